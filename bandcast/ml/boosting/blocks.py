"""Cached training data for boosting and k-means: row blocks that are aggregated in every pass.

This is the only place where the library computes on an RDD. The blocks are NumPy arrays that are
opaque to Catalyst, and a DataFrame would add planning, conversion and copying to every pass.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel

from bandcast.ml.boosting.shipping import BroadcastClassRegistry
from bandcast.sources.files import Files
from bandcast.sources.workspace import create_scratch_dir

# Approximate limit on the partial aggregates merged by a single task or by the driver.
MAX_FAN_IN = 32

# With a serialized storage level, Spark would decompress and copy every block in every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Blocks are cached in chunks of this size, which are sent to Python through small, reused buffers.
_CHUNK_BYTES = 1 << 17
# All executors are idle while the driver decompresses the collected partial aggregates.
_DECOMPRESSION_THREADS = 3


class Block(NamedTuple):
    """The training rows of one partition."""

    # Binned features in the layout used by ``routing``.
    planes: list[np.ndarray]
    # The same bins in the layout used for histograms in ``bundles``.
    cells: np.ndarray
    links: np.ndarray
    # Label minus prediction for each target and row, or NaN if the label is missing.
    residuals: np.ndarray


Tally = TypeVar("Tally")


class BlockTable:
    """Blocks cached on the executors. Lost blocks are recomputed from the last checkpoint.

    ``block_type`` is the named tuple class that holds a block's arrays.
    """

    def __init__(
        self,
        df: DataFrame,
        to_blocks: Callable[[Iterator[pa.RecordBatch]], Iterator[Block]],
        block_type: type = Block,
    ):
        def build_pickled_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in to_blocks(batches):
                yield pa.record_batch({"block": [pickle.dumps(tuple(block))]})

        self._spark = df.sparkSession
        self._layout = block_type
        blocks = df.mapInArrow(build_pickled_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row[0])
        )
        self._blocks = _persist_blocks(blocks)
        self._n_partitions = blocks.getNumPartitions()
        self._superseded, self._checkpoints = [], []
        self._classes = BroadcastClassRegistry(self._spark.sparkContext)

    def update(self, transform: Callable[[Iterator[Block]], Iterator[Block]]) -> None:
        """Lazily transform the blocks. The transform runs in the tasks of the next ``count``."""
        self._superseded.append(self._blocks)
        load_transform = self._classes.pack(
            _wrap_block_action(transform, self._layout), lasting=True
        )
        self._blocks = _persist_blocks(
            self._blocks.mapPartitions(
                lambda partition: map(tuple, load_transform()(partition))
            )
        )

    def count(
        self,
        aggregate: Callable[[Iterator[Block]], Tally],
        merge: Callable[[list[Tally]], Tally],
    ) -> Tally:
        """Aggregate each partition and tree-reduce the partial aggregates in one Spark job."""
        load_aggregate = self._classes.pack(_wrap_block_action(aggregate, self._layout))
        partials = self._blocks.mapPartitionsWithIndex(
            lambda index, partition: [(index, _compress(load_aggregate()(partition)))]
        )
        n_partials = self._n_partitions
        while n_partials > MAX_FAN_IN:
            n_partials = math.ceil(n_partials / MAX_FAN_IN)
            partials = _merge_level(partials, n_partials, self._classes.pack(merge))
        with ThreadPoolExecutor(_DECOMPRESSION_THREADS) as pool:
            result = merge(
                list(
                    pool.map(
                        _decompress, (partial for _, partial in partials.collect())
                    )
                )
            )
        while self._superseded:
            self._superseded.pop().unpersist()
        return result

    def checkpoint(self) -> None:
        """Checkpoint to shared storage to truncate the lineage, replacing the last checkpoint."""
        checkpoint_dir = create_scratch_dir(self._spark)
        path = f"{checkpoint_dir.path}/blocks"
        self._blocks.mapPartitions(_deserialize_blocks).saveAsPickleFile(
            path, batchSize=1
        )
        self.close()
        # Read files one by one: a directory read would split large files and skew the partitions.
        sc = self._spark.sparkContext
        file_names = Files(self._spark).names_in(path)
        restored = sc.union(
            [sc.pickleFile(f"{path}/{name}", 1).coalesce(1) for name in file_names]
        )
        self._blocks = _persist_blocks(restored)
        self._checkpoints.append(checkpoint_dir)

    def close(self) -> None:
        """Unpersist the cached blocks and delete their last checkpoint."""
        for blocks in [*self._superseded, self._blocks]:
            blocks.unpersist()
        self._classes.release()
        while self._checkpoints:
            self._checkpoints.pop().remove()


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.flatMap(_serialize_block).persist(_STORAGE_LEVEL)


def _serialize_block(block: tuple) -> Iterator[tuple | bytes]:
    """Yield a header, followed by the block's array buffers in chunks."""
    buffers = []
    metadata = pickle.dumps(
        block, 5, buffer_callback=lambda buffer: buffers.append(buffer.raw())
    )
    yield metadata, list(map(len, buffers))
    for buffer in buffers:
        for start in range(0, len(buffer), _CHUNK_BYTES):
            yield bytes(buffer[start : start + _CHUNK_BYTES])


def _deserialize_blocks(pieces: Iterator[tuple | bytes]) -> Iterator[tuple]:
    """Deserialize all blocks in a partition. Inverse of ``_serialize_block``."""
    pieces = iter(pieces)
    for metadata, sizes in pieces:
        # One large allocation causes fewer page faults than many. Each array is 8-byte aligned.
        offsets = 8 * np.cumsum([0, *(-(-size // 8) for size in sizes)])
        memory = memoryview(np.empty(offsets[-1], np.uint8))
        buffers = [memory[start : start + size] for start, size in zip(offsets, sizes)]
        for buffer in buffers:
            for start in range(0, len(buffer), _CHUNK_BYTES):
                buffer[start : start + _CHUNK_BYTES] = next(pieces)
        yield pickle.loads(metadata, buffers=buffers)


def _wrap_block_action(action: Callable, block_type: type) -> Callable:
    """Wrap ``action`` so that it receives a partition's blocks as ``block_type`` instances.

    Blocks are stored as plain tuples so that executors can read them without this package.
    """
    return lambda partition: action(
        map(block_type._make, _deserialize_blocks(partition))
    )


def _merge_level(
    partials: RDD, n_partitions: int, load_merge: Callable[[], Callable]
) -> RDD:
    def merge_partition(index: int, partition: Iterator[tuple]) -> list[tuple]:
        return [
            (
                index,
                _compress(
                    load_merge()([_decompress(partial) for _, partial in partition])
                ),
            )
        ]

    return partials.partitionBy(n_partitions, int).mapPartitionsWithIndex(
        merge_partition
    )


def _compress(partial: Tally) -> tuple[bytes, int]:
    """Pickle and compress a partial aggregate, returning the bytes and their uncompressed size.

    Partial aggregates are mostly zeros, and megabytes per task would fill Spark's network buffers.
    """
    pickled = pickle.dumps(partial, pickle.HIGHEST_PROTOCOL)
    return pa.compress(pickled, "zstd", asbytes=True), len(pickled)


def _decompress(deflated: tuple[bytes, int]) -> Tally:
    return pickle.loads(pa.decompress(*deflated, codec="zstd", asbytes=True))
