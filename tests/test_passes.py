"""Tests that passes over cached blocks are exact, with low CPU, network and memory overhead."""

import gc
from contextlib import closing

import numpy as np
import pytest
from pyspark import RDD, cloudpickle
from bandcast.ml.boosting.blocks import Block, BlockTable
from bandcast.ml.trees import Bins

BINS = Bins(
    [np.arange(254.0), np.arange(254.0), np.arange(6.0), np.arange(1.0), np.arange(0.0)]
)


def make_binned_rows(n_rows):
    """Generate random bin indices, including missing-value bins. Feature 2 depends on feature 0."""
    rng = np.random.default_rng(0)
    binned = np.array(
        [rng.integers(0, max_bin + 1, n_rows) for max_bin in BINS.missing - BINS.first]
    )
    binned[2] = binned[0] % 8
    return binned.astype(np.uint8)


def test_sparse_histograms_produce_small_task_results(spark, monkeypatch):
    original_collect, result_sizes = RDD.collect, []

    def collect_and_record_size(rdd):
        results = original_collect(rdd)
        result_sizes.append(len(cloudpickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    with closing(BlockTable(spark.range(2, numPartitions=2), lambda _: [])) as table:
        assert np.array_equal(
            table.count(lambda _: np.eye(1_000), sum), 2 * np.eye(1_000)
        )
    assert sum(result_sizes) < 100_000


def test_blocks_round_trip_through_cache_as_small_deserialized_records(spark):
    def make_block():
        planes = [
            np.arange(12, dtype=np.uint64).reshape(3, 4).T,
            np.empty((2, 0), np.uint64),
        ]
        return Block(
            planes, np.arange(7, dtype=np.uint8), np.arange(9)[::2], np.arange(1e6)
        )

    def get_arrays(block):
        return [*block.planes, *block[1:]]

    def double_residuals(blocks):
        return (block._replace(residuals=2 * block.residuals) for block in blocks)

    with closing(
        BlockTable(
            spark.range(2, numPartitions=2), lambda _: [make_block(), make_block()]
        )
    ) as table:
        for step in (lambda: table.update(double_residuals), table.checkpoint):
            step()
            actual = table.count(
                lambda blocks: list(map(get_arrays, blocks)),
                lambda partials: sum(partials, []),
            )
            np.testing.assert_equal(
                actual, 4 * [get_arrays(*double_residuals([make_block()]))]
            )
            assert table._blocks.getStorageLevel().deserialized
            assert (
                table._blocks.map(lambda record: len(cloudpickle.dumps(record))).max()
                < 200_000
            )


def test_workers_exclude_library_objects_from_garbage_collection(spark):
    with closing(BlockTable(spark.range(2, numPartitions=2), lambda _: [])) as table:
        assert table.count(lambda _: len(gc.get_objects()), max) < 35_000
