"""Balanced range partitioning, and row numbering without a global window.

Range boundaries come from a hash sample and are embedded in the plan as literals. A row's range
therefore depends only on its own key and is deterministic across task retries.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bandcast.functions.numeric import uniform_hash
from bandcast.session import run_concurrently, create_small_df

RANGE = "_range"
OFFSET = "_offset"

SAMPLES_PER_RANGE = 32
MIN_RANGE_ROWS = 2_048
TARGET_RANGE_ROWS = 4_000_000
# Limits data collected to the driver: about a million sampled keys, and one offset per range.
MAX_RANGES = 32_768
# Chunks of a hot key share hash partitions with other keys, so they are smaller than ranges,
# which each get a dedicated partition.
RANGES_PER_CORE = 2
HOT_PIECES_PER_CORE = 8
# A task needs about 100 MB to sort this many history rows.
MAX_SORTED_ROWS = 500_000

SortOrder = Sequence[Column | str]


def sample_fraction(
    rows: DataFrame,
    ranges_per_core: int,
    rows_per_range: int | None = None,
    n_rows: int | None = None,
) -> float:
    """Return the sampling fraction that yields about ``SAMPLES_PER_RANGE`` rows per range."""
    n_rows = max(rows.count() if n_rows is None else n_rows, 1)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_ranges = max(
        ranges_per_core * n_cores, n_rows / (rows_per_range or TARGET_RANGE_ROWS)
    )
    n_ranges = math.ceil(min(target_ranges, n_rows / MIN_RANGE_ROWS, MAX_RANGES))
    return min(n_ranges * SAMPLES_PER_RANGE / n_rows, 1.0)


def sample_keys(
    rows: DataFrame,
    order: SortOrder,
    ranges_per_core: int,
    rows_per_range: int | None = None,
    n_rows: int | None = None,
) -> list[Row]:
    """Collect a bounded sample of the sort keys, sorted with nulls first. Keys must be unique."""
    sample_df = rows.filter(
        uniform_hash(0, *order)
        < sample_fraction(rows, ranges_per_core, rows_per_range, n_rows)
    )
    keys = (row[0] for row in sample_df.select(_key(order)).collect())
    return sorted(keys, key=lambda key: [(value is not None, value) for value in key])


def compute_range_boundaries(
    rows: DataFrame, order: SortOrder, rows_per_range: int | None = None
) -> list[Row]:
    """Return boundary keys for ranges of up to about ``rows_per_range`` (default ``TARGET_RANGE_ROWS``)."""
    return sample_keys(rows, order, RANGES_PER_CORE, rows_per_range)[
        ::SAMPLES_PER_RANGE
    ]


def assign_ranges(rows: DataFrame, order: SortOrder, cuts: Sequence[Row]) -> DataFrame:
    """Add ``RANGE``, the number of boundaries at or before the row's key, using binary search."""
    sort_key = _key(order)
    schema = ArrayType(rows.select(sort_key).schema[0].dataType)
    boundaries = F.from_json(
        F.lit(json.dumps([cut.asDict() for cut in cuts], default=str)), schema
    )
    rows = rows.withColumn(RANGE, F.lit(0))
    for bit in reversed(range(len(cuts).bit_length())):
        candidate_range = F.col(RANGE) + (1 << bit)
        reaches_boundary = F.get(boundaries, candidate_range - 1) <= sort_key
        rows = rows.withColumn(
            RANGE, F.when(reaches_boundary, candidate_range).otherwise(F.col(RANGE))
        )
    return rows


def number_rows(
    rows: DataFrame,
    order: SortOrder,
    position_col: str,
    within: Sequence[str] = (),
    overall_position: str | None = None,
) -> DataFrame:
    """Number the rows of each ``within`` group from 0 in the given order, with one shuffle.

    A large group spans several ranges. ``overall_position`` names an optional column with the
    global row number. The output partitions follow the sort order.
    """
    sort_cols = {f"_order_{i}": _to_column(col) for i, col in enumerate(order)}
    keyed_df = rows.withColumns(sort_cols)
    full_order = [*within, *sort_cols]
    boundaries = compute_range_boundaries(keyed_df, full_order)
    ranged_df = assign_ranges(keyed_df, full_order, boundaries)

    groups = ({overall_position: []} if overall_position else {}) | {
        position_col: list(within)
    }
    offset_jobs = [
        partial(range_offsets, ranged_df, group) for group in groups.values()
    ]
    offset_dfs = run_concurrently(rows.sparkSession, *offset_jobs)
    numbered_df = ranged_df.repartitionById(len(boundaries) + 1, RANGE)
    for (name, group), offset_df in zip(groups.items(), offset_dfs):
        # Both windows need the same order, so they share one sort.
        range_window = Window.partitionBy(RANGE, *group).orderBy(
            *full_order[len(group) :]
        )
        numbered_df = (
            numbered_df.withColumn(name, F.row_number().over(range_window) - 1)
            .join(F.broadcast(offset_df), [RANGE, *group], "left")
            .withColumn(name, F.coalesce(OFFSET, F.lit(0)) + F.col(name))
            .drop(OFFSET)
        )
    return numbered_df.select(*rows.columns, *groups)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions than that."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= n_cores else rows.repartition(n_cores)


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by key, targeting at most ``MAX_SORTED_ROWS`` per partition. Triggers a count."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(n_cores, math.ceil(rows.count() / MAX_SORTED_ROWS)), *keys
    )


def range_offsets(ranged: DataFrame, group: list[str]) -> DataFrame:
    """Compute each range's row offset: the preceding row count of the one group that can span into it."""
    counts_df = ranged.groupBy(RANGE, *group).agg(F.count("*").alias(OFFSET))
    last_groups_df = counts_df.groupBy(RANGE).agg(F.max(F.struct(*group, OFFSET)))
    running_counts, offsets = Counter(), []
    for range_id, (*group_key, size) in sorted(last_groups_df.collect()):
        running_counts[tuple(group_key)] += size
        offsets.append((range_id + 1, *group_key, running_counts[tuple(group_key)]))
    return create_small_df(ranged.sparkSession, offsets, counts_df.schema)


def _key(order: SortOrder) -> Column:
    return F.struct(
        *(_to_column(col).alias(f"part_{i}") for i, col in enumerate(order))
    )


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
