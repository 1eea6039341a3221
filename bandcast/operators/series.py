"""Window functions over each product's time series: lags, trailing means and the rare-product flag.

To handle skew, a product too large for one task is split into consecutive chunks. Each chunk is
prefixed with copies of the few preceding rows, so results match a window over the whole series.
"""

from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.functions.calendar import date_sort_key
from bandcast.functions.numeric import indicator
from bandcast.operators.ranges import (
    HOT_PIECES_PER_CORE,
    RANGE,
    SAMPLES_PER_RANGE,
    assign_ranges,
    sample_keys,
)
from bandcast.schema import DATE_COL, LINE_NO, PRICES, PRODUCT_ID

# Trailing windows are measured in rows, not days, despite the "_7d" column suffix.
TRAILING_ROWS = 7
# A product with at most this many rows is rare.
RARE_PRODUCT_MAX_ROWS = 5


def series_order() -> list[Column]:
    """Return the sort order within a product: by date with nulls last, then by line number."""
    return [date_sort_key(F.col(DATE_COL)), F.col(LINE_NO)]


def with_series_windows(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int,
    order: Sequence[Column] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows within the product.

    Pass the input's row count as ``n_rows`` to skip counting it.
    """
    order = list(order or series_order())
    split_points = _find_skew_split_points(df, order, reach, n_rows)
    if not split_points:
        return df.withColumns(
            build_columns(Window.partitionBy(PRODUCT_ID).orderBy(*order))
        )

    chunked_df = assign_ranges(df, [PRODUCT_ID, *order], split_points)
    chunk_window = Window.partitionBy(PRODUCT_ID, RANGE)
    overlap_df = (
        chunked_df.filter(
            F.col(PRODUCT_ID).isin(sorted({point[0] for point in split_points}))
        )
        .withColumn(
            "_from_end", F.row_number().over(chunk_window.orderBy(*map(F.desc, order)))
        )
        .filter(F.col("_from_end") <= reach)
        .withColumn(RANGE, F.col(RANGE) + 1)
    )
    return (
        chunked_df.unionByName(overlap_df, allowMissingColumns=True)
        .withColumns(build_columns(chunk_window.orderBy(*order)))
        .filter(F.col("_from_end").isNull())
        .drop(RANGE, "_from_end")
    )


def _find_skew_split_points(
    df: DataFrame, order: list[Column], reach: int, n_rows: int | None = None
) -> list[Row]:
    """Find split points for skewed products, leaving more than ``reach`` rows in every chunk."""
    stride = max(SAMPLES_PER_RANGE, reach + 1)
    sample = sample_keys(df, [PRODUCT_ID, *order], HOT_PIECES_PER_CORE, n_rows=n_rows)
    split_points = []
    for _, keys in groupby(sample, key=itemgetter(0)):
        split_points += list(keys)[stride:-stride:stride]
    return split_points


def lag_columns(
    window: WindowSpec, columns: Sequence[str] = PRICES, offset: int = 1
) -> dict[str, Column]:
    """Build a lag expression for each column. Requires ``reach >= offset``."""
    return {f"{name}_lag{offset}": F.lag(name, offset).over(window) for name in columns}


def trailing_mean_columns(
    window: WindowSpec,
    columns: Sequence[str] = PRICES,
    window_size: int = TRAILING_ROWS,
) -> dict[str, Column]:
    """Build means over the preceding rows, ignoring nulls. Requires ``reach >= window_size``."""
    trailing_window = window.rowsBetween(-window_size, -1)
    return {
        f"{name}_{window_size}d": F.avg(name).over(trailing_window) for name in columns
    }


def is_rare(n_rows: Column, max_rows: int = RARE_PRODUCT_MAX_ROWS) -> Column:
    """Return 1 if a product has too few rows for reliable lags, otherwise 0."""
    return indicator(n_rows <= max_rows)


def rare_flag(
    window: WindowSpec, max_rows: int = RARE_PRODUCT_MAX_ROWS
) -> dict[str, Column]:
    """Build the per-row ``is_rare`` flag. Requires ``reach >= max_rows`` so no chunk is wrongly flagged."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {"is_rare_product": is_rare(F.count("*").over(unbounded_window), max_rows)}


def with_lag_features(history_df: DataFrame) -> DataFrame:
    """Add the previous band and the mean of the seven preceding bands."""
    return with_series_windows(
        history_df,
        lambda w: lag_columns(w) | trailing_mean_columns(w),
        reach=TRAILING_ROWS,
    )


def filter_usable_rows(history_df: DataFrame) -> DataFrame:
    """Keep rows whose previous row for the same product has both prices.

    Only these rows have both lags, so only they are used for training and for scoring lookups.
    """
    flagged_df = with_series_windows(
        history_df, lambda w: {"_usable": follows_priced_row(w)}, reach=1
    )
    return flagged_df.filter("_usable").drop("_usable")


def follows_priced_row(window: WindowSpec) -> Column:
    """Return whether the previous row has both prices. Requires ``reach >= 1``."""
    return F.lag(Band.of().complete, 1, False).over(window)
