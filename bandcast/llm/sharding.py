"""Split rows into contiguous shards of nearly equal byte size using a distributed prefix sum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandcast.llm.rows import unnest_columns, nest_columns
from bandcast.operators.ranges import RANGE, assign_ranges, compute_range_boundaries
from bandcast.session import create_small_df
from bandcast.sources.workspace import materialize

# Capped because one offset per shard is broadcast.
MAX_SHARDS = 1_000_000
_ADDED_COLUMNS = ("shard", "slot")


def assign_shards(
    df: DataFrame, size: Column, order_by: Sequence[str], n_shards: int
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot``, a consecutive row index within the shard.

    Rows are sorted by ``order_by`` and split at evenly spaced cumulative byte offsets. Each row is
    assigned to the shard containing its midpoint, so each shard is within one row's size of its
    target. Only per-partition totals are collected; each task computes its own range's running sum.

    Null keys sort first. Rows with equal keys are all retained in input order and may span several
    partitions. Null or negative sizes are treated as 0. Some shards are empty if there are too few
    rows, and empty input gives empty output. Input columns are preserved under any name, unless an
    added column replaces them.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}.")
    sort_keys = {f"key_{i}": F.col(name) for i, name in enumerate(order_by)}
    sort_keys["arrival"] = F.monotonically_increasing_id()
    sort_cols = list(sort_keys)
    materialized_df = materialize(
        nest_columns(
            df,
            _ADDED_COLUMNS,
            size=F.greatest(size.cast("long"), F.lit(0)),
            **sort_keys,
        )
    )
    boundaries = compute_range_boundaries(materialized_df, sort_cols)
    ranged_df = assign_ranges(materialized_df, sort_cols, boundaries)
    range_offsets, total_bytes = _compute_range_offsets(ranged_df)

    window = (
        Window.partitionBy(RANGE)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    twice_midpoint = 2 * (F.col("bytes_before") + F.sum("size").over(window)) - F.col(
        "size"
    )
    shard_id = F.call_function(
        "div",
        twice_midpoint.cast("decimal(20, 0)") * n_shards,
        F.lit(2 * max(total_bytes, 1)),
    )
    sharded_df = (
        ranged_df.repartitionById(len(boundaries) + 1, RANGE)
        .join(F.broadcast(range_offsets), RANGE)
        .select(
            "row",
            F.least(shard_id, F.lit(n_shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(window)).alias("position"),
        )
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = F.col("position") - F.col("first")
    return unnest_columns(
        sharded_df.join(F.broadcast(shard_starts), "shard").withColumn("slot", slot),
        _ADDED_COLUMNS,
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 250_000
) -> None:
    """Write each shard, sorted by slot, to a ``shard=<n>`` Parquet partition in a new directory.

    Shards larger than ``rows_per_file`` rows are written as consecutive files by multiple tasks.
    """
    slot = F.col("slot")
    n_files = max(sharded_df.filter(slot % rows_per_file == 0).count(), 1)
    partitioned_df = sharded_df.repartitionByRange(
        n_files, "shard", F.floor(slot / rows_per_file)
    )
    writer = partitioned_df.sortWithinPartitions("shard", slot).write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)


def _compute_range_offsets(ranged_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the starting row and byte offsets of each range, and the total byte count."""
    totals = ranged_df.groupBy(RANGE).agg(F.count("*"), F.sum("size")).collect()
    offsets, n_rows, n_bytes = [], 0, 0
    for range_id, range_rows, range_bytes in sorted(totals):
        offsets.append((range_id, n_rows, n_bytes))
        n_rows = n_rows + range_rows
        n_bytes = n_bytes + range_bytes
    schema = f"{RANGE} int, rows_before long, bytes_before long"
    return create_small_df(ranged_df.sparkSession, offsets, schema), n_bytes
