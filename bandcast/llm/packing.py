"""Pack documents into training sequences using hierarchical best-fit bin packing."""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandcast.llm.arrays import (
    Strings,
    enumerate_segments,
    list_array,
    lengths_to_offsets,
    struct_array,
    make_text_udf,
)
from bandcast.llm.byte_bpe import ByteBpe
from bandcast.llm.rows import unnest_columns, nest_columns
from bandcast.sources.workspace import materialize, staged

# A group needs enough items for best fit to pack well, but must fit in one task's memory.
MIN_GROUP_ITEMS = 8_192
MAX_GROUP_ITEMS = 262_144
MIN_GROUPS = 2
FAN_IN = 8
# Only one Python worker runs per task here, so it can encode in larger slices.
ENCODING_SLICE_BYTES = 8 << 20

_ADDED_COLUMNS = ("sequence_id", "offset")
_PLACEMENT_SCHEMA = "group int, item long, sequence_id long, offset long, filled long"


def encode_and_chunk(
    df: DataFrame, bpe: ByteBpe, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns one (doc_id, piece, start, length, ids) row per chunk. Only a document's first chunk
    can be partial. ``start`` is the chunk's token offset in the document, and ``ids`` holds
    little-endian 32-bit integers. A null or empty text yields one chunk with only ``eos_id``.
    Each row is chunked separately, even if its id is null or duplicated. Other columns are ignored.
    """
    encode = bpe.encoder(df.sparkSession)

    def chunk_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        n_tokens = np.diff(offsets) + 1
        n_chunks = -(-n_tokens // capacity)
        text_ids, chunk_ids = enumerate_segments(n_chunks)
        ends = n_tokens[text_ids] - capacity * (n_chunks[text_ids] - 1 - chunk_ids)
        lengths = np.minimum(ends, capacity)
        id_bytes = Strings(
            ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(lengths)
        ).to_arrow()
        chunks = struct_array(
            piece=chunk_ids, start=ends - lengths, length=lengths, ids=id_bytes
        )
        return list_array(lengths_to_offsets(n_chunks), chunks)

    schema = "array<struct<piece int, start long, length long, ids binary>>"
    chunk_udf = make_text_udf(chunk_batch, schema, ENCODING_SLICE_BYTES)
    chunked_df = df.select(
        "doc_id", chunk_udf(F.make_valid_utf8("text")).alias("pieces")
    )
    return chunked_df.select("doc_id", F.inline("pieces"))


def pack_chunks(
    chunks_df: DataFrame, capacity: int, min_fill_ratio: float = 0.99
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` so each sequence's total ``length`` fits in ``capacity``.

    Each partition is packed with best-fit decreasing. Sequences that reach ``min_fill_ratio``
    are final. The rest become the items of the next level, where partitions are merged
    ``FAN_IN`` at a time and repacked. Packing operates only on item ids and lengths. Offsets are
    contiguous from 0; sequence ids are unique but not consecutive.

    Duplicate rows are packed as separate items. A row whose length is null, negative or above
    ``capacity`` gets a null sequence id and offset. Empty input returns an empty result. Input
    columns are preserved regardless of name, unless an added column overwrites them.
    """
    length = F.col("length").cast("long")
    item_id = F.monotonically_increasing_id()
    indexed_df = materialize(
        nest_columns(chunks_df, _ADDED_COLUMNS, length=length, item=item_id)
    )
    items_df = indexed_df.select("item", "length").filter(
        F.col("length").between(0, capacity)
    )
    n_items = items_df.count()
    parallelism = chunks_df.sparkSession.sparkContext.defaultParallelism
    target_groups = min(parallelism, n_items // MIN_GROUP_ITEMS)
    n_groups = max(MIN_GROUPS, target_groups, math.ceil(n_items / MAX_GROUP_ITEMS))
    assigned_df = items_df.withColumn("group", F.pmod(F.hash("item"), F.lit(n_groups)))
    placements_df = _pack_level(
        assigned_df, n_groups, capacity, min_fill_ratio * capacity
    )
    return unnest_columns(
        indexed_df.join(placements_df, "item", "left"), _ADDED_COLUMNS
    )


def assemble_sequences(df: DataFrame) -> DataFrame:
    """Return one row per packed sequence with its ordered ``ids``, ``doc_ids`` and ``lengths``."""
    chunk = F.struct("offset", "doc_id", "length", "ids")
    sequences_df = df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    bins, offsets = [], []
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    for item_index, length in enumerate(lengths):
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            free_size, bin_id = capacity, item_index
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _pack_level(
    items: DataFrame, n_groups: int, capacity: int, enough: float
) -> DataFrame:
    """Recursively pack (item, length, group) rows and return each item's final placement."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        return pa.table(
            {
                "group": group["group"],
                "item": group["item"],
                "sequence_id": group["item"].take(bins),
                "offset": offsets,
                "filled": np.bincount(bins, lengths).astype(np.int64)[bins],
            }
        )

    output_cols = ("item", "sequence_id", "offset")
    groups = items.repartitionById(n_groups, "group").groupBy("group")
    packed_df = groups.applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    if n_groups == 1:
        return materialize(packed_df.select(*output_cols))
    with staged(packed_df) as placements_df:
        is_first = F.col("item") == F.col("sequence_id")
        underfull_df = placements_df.filter(is_first & (F.col("filled") < enough))
        n_next_groups = math.ceil(
            max(n_groups / FAN_IN, underfull_df.count() / MAX_GROUP_ITEMS)
        )
        # All but one bin per group are over half full. If too many remain for the groups to be
        # merged, they are too large to share a bin anyway.
        if n_next_groups > math.ceil(n_groups / 2):
            return materialize(placements_df.select(*output_cols))
        next_items_df = underfull_df.select(
            "item",
            F.col("filled").alias("length"),
            (F.col("group") % n_next_groups).alias("group"),
        )
        repacked_df = _pack_level(next_items_df, n_next_groups, capacity, enough)
        repacked_df = repacked_df.toDF("sequence_id", "merged_id", "shift")
        return materialize(
            placements_df.join(repacked_df, "sequence_id", "left").select(
                "item",
                F.coalesce("merged_id", "sequence_id").alias("sequence_id"),
                (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
            )
        )
