"""Build a globally sorted capture index with an external merge sort."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bandcast.llm import urls
from bandcast.llm.archives.loser_tree import merge_sorted
from bandcast.llm.arrays import enumerate_segments, run_starts
from bandcast.llm.rows import cast_to_schema, unnest_columns, nest_columns
from bandcast.operators.ranges import (
    OFFSET,
    RANGE,
    assign_ranges,
    compute_range_boundaries,
    range_offsets,
)
from bandcast.sources.workspace import materialize

_ADDED_COLUMNS = ("url_key", "position", "capture_no")
_SORT_COLUMNS = ("url_key", "micros", "page_id", "run_place")
# ``monotonically_increasing_id`` stores the row number in these low bits, below the partition id.
_POSITION_BITS = 33
_KEYS_PER_READ = 256
_NULLS_LAST_KEY = 2**63 - 1


def merge_capture_index(captures: DataFrame, range_rows: int = 250_000) -> DataFrame:
    """Sort captures (page_id, url, fetched_at) by URL key and timestamp, and assign row numbers.

    Adds ``url_key``, ``position`` (the global row number) and ``capture_no`` (the row number
    within the URL key); both numbers are zero-based. The result is ordered across partitions.

    Each input partition is sorted and materialized as a run. The key space is split into ranges
    of about ``range_rows`` rows, and one task per range merges its slice of every run with a
    loser tree. The captures of a hot URL may span many ranges.

    A null URL gets the empty key and sorts first; null timestamps and ids sort last. Ties are
    broken by ascending page id, and duplicate rows get consecutive numbers. Empty input returns
    no rows. All input columns are preserved unless an added column has the same name.
    """
    keyed = nest_columns(
        captures,
        _ADDED_COLUMNS,
        url_key=F.coalesce(urls.sort_key(F.col("url")), F.lit("")),
        micros=F.coalesce(
            F.unix_micros(F.col("fetched_at").cast("timestamp")), F.lit(_NULLS_LAST_KEY)
        ),
        page_id=F.coalesce(F.col("page_id").cast("long"), F.lit(_NULLS_LAST_KEY)),
    )
    locally_sorted = keyed.sortWithinPartitions(*_SORT_COLUMNS[:-1])
    runs = materialize(
        locally_sorted.withColumn("run_place", F.monotonically_increasing_id())
    )
    boundaries = compute_range_boundaries(runs, _SORT_COLUMNS, range_rows)
    with_ranges = assign_ranges(runs, _SORT_COLUMNS, boundaries)

    passthrough_schema = with_ranges.select("row", RANGE, "url_key").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL("position long, capture_no long")]
    )

    def merge(rows: pa.Table) -> pa.Table:
        return cast_to_schema(_merge_range(rows), schema)

    range_groups = with_ranges.repartitionById(len(boundaries) + 1, RANGE).groupBy(
        RANGE
    )
    merged = range_groups.applyInArrow(merge, schema)
    for index_col, keys in (("position", []), ("capture_no", ["url_key"])):
        merged = (
            merged.join(
                F.broadcast(range_offsets(with_ranges, keys)), [RANGE, *keys], "left"
            )
            .withColumn(index_col, F.col(index_col) + F.coalesce(OFFSET, F.lit(0)))
            .drop(OFFSET)
        )
    return unnest_columns(merged, _ADDED_COLUMNS)


def _merge_range(rows: pa.Table) -> pa.Table:
    """Merge the sorted runs within one range and assign row numbers relative to its start."""
    # A shuffle doesn't guarantee row order, so restore each run's order from its row numbers.
    rows = rows.sort_by("run_place")
    starts = np.flatnonzero(run_starts(rows["run_place"].to_numpy() >> _POSITION_BITS))
    runs = [
        _iter_sort_keys(rows, start, end)
        for start, end in pairwise([*starts, len(rows)])
    ]
    sort_indices = np.fromiter(
        (key[-1] for key in merge_sorted(runs)), np.int64, len(rows)
    )
    merged = rows.select(["row", RANGE, "url_key"]).take(sort_indices)
    url_codes = (
        merged["url_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, capture_no = enumerate_segments(np.bincount(url_codes))
    numbered = merged.append_column("position", pa.array(np.arange(len(rows))))
    return numbered.append_column("capture_no", pa.array(capture_no))


def _iter_sort_keys(rows: pa.Table, run_start: int, run_end: int) -> Iterator[tuple]:
    """Yield ``(*sort_key, row_index)`` for each row of a run, reading in small batches."""
    for start in range(run_start, run_end, _KEYS_PER_READ):
        stop = min(start + _KEYS_PER_READ, run_end)
        columns = (rows[name][start:stop].to_pylist() for name in _SORT_COLUMNS[:-1])
        yield from zip(*columns, range(start, stop))
