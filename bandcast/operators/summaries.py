"""Grouped statistics of observed price bands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.functions.numeric import steady_mean, steady_std
from bandcast.operators.encoding import stack_levels
from bandcast.operators.cleaning import drop_incomplete
from bandcast.schema import (
    DATE_COL,
    FLAGS,
    HIGH,
    HIERARCHY_LEVELS,
    LOW,
    PRICES,
    PRODUCT_ID,
    STORE_COUNT,
)
from bandcast.sources.workspace import materialize

SEASONAL_PERIODS = ("dow", "month")


def band_mean_aggs(band: Band) -> list[Column]:
    """Build aggregates for the mean lower bound, upper bound and width, each ignoring its own nulls."""
    return [
        F.avg(band.low).alias("mean_p05"),
        F.avg(band.high).alias("mean_p95"),
        F.avg(band.width).alias("mean_width"),
    ]


def invalid_band_count_aggs() -> list[Column]:
    """Build aggregates that count all rows, non-positive bounds and zero-width bands."""
    band, n_rows = Band.of(), F.count("*")
    n_zero_width = F.count_if(band.low == band.high)
    return [
        n_rows.alias("n_rows"),
        F.count_if(band.low <= 0).alias("n_nonpositive_p05"),
        F.count_if(band.high <= 0).alias("n_nonpositive_p95"),
        n_zero_width.alias("n_zero_width"),
        F.try_divide(n_zero_width * 100.0, n_rows).alias("zero_width_pct"),
    ]


def means_by(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count and mean band per group, excluding null keys."""
    grouped = drop_incomplete(df, keys).groupBy(*keys)
    return grouped.agg(F.count("*").alias("n_rows"), *band_mean_aggs(Band.of()))


def means_by_each(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    """Compute ``means_by`` for each column separately, in one pass."""
    keys = (f"{prefix}_name", f"{prefix}_value")
    return means_by(df.unpivot(list(PRICES), list(columns), *keys), *keys)


def flag_means(df: DataFrame) -> DataFrame:
    """Compute the mean band by promotion flag and by holiday flag."""
    return means_by_each(df, FLAGS, "flag")


def day_means(df: DataFrame) -> DataFrame:
    """Compute the mean band for each day."""
    return means_by(df, DATE_COL)


def seasonal_widths(
    df: DataFrame, periods: Sequence[str] = SEASONAL_PERIODS
) -> DataFrame:
    """Compute the mean band width by each of the given calendar columns from the source data."""
    return means_by_each(df, periods, "period").drop("mean_p05", "mean_p95")


def compute_all_means(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute ``flag_means``, ``day_means`` and ``seasonal_widths`` in one pass."""
    keys = (*FLAGS, DATE_COL, *SEASONAL_PERIODS)
    grouped = df.groupingSets([[key] for key in keys], *keys)
    means_df = materialize(
        grouped.agg(F.count("*").alias("n_rows"), *band_mean_aggs(Band.of()))
    )
    measures = means_df.columns[len(keys) :]

    def unpivot_means(columns: Sequence[str], prefix: str) -> DataFrame:
        name_col = f"{prefix}_name"
        value_col = f"{prefix}_value"
        unpivoted_df = means_df.unpivot(measures, list(columns), name_col, value_col)
        return drop_incomplete(unpivoted_df, [value_col]).select(
            name_col, value_col, *measures
        )

    return (
        unpivot_means(FLAGS, "flag"),
        drop_incomplete(means_df, [DATE_COL]).select(DATE_COL, *measures),
        unpivot_means(SEASONAL_PERIODS, "period").drop("mean_p05", "mean_p95"),
    )


def product_statistics(df: DataFrame, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Compute each product's mean, sample standard deviation, min and max of both bounds and the width."""
    band = Band.of()
    measures = {**band.named(), "price_width": band.width}
    agg_funcs = {"mean": steady_mean, "std": steady_std, "min": F.min, "max": F.max}
    aggs = [
        func(value).alias(f"{measure}_{stat_name}")
        for measure, value in measures.items()
        for stat_name, func in agg_funcs.items()
    ]
    return df.groupBy(PRODUCT_ID).agg(F.count("*").alias("n_rows"), *aggs, *extra_aggs)


def hierarchy_statistics(
    df: DataFrame, levels: Sequence[str] = HIERARCHY_LEVELS
) -> DataFrame:
    """Compute price and store coverage statistics for each ID at each hierarchy level, in one scan."""
    return (
        stack_levels(df, [PRODUCT_ID, *PRICES, STORE_COUNT], levels)
        .filter(F.col("level_id").isNotNull())
        .groupBy("level_name", "level_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(PRODUCT_ID).alias("n_products"),
            F.avg(LOW).alias("price_05_mean"),
            F.stddev_samp(LOW).alias("price_05_std"),
            F.avg(HIGH).alias("price_95_mean"),
            F.stddev_samp(HIGH).alias("price_95_std"),
            F.avg(STORE_COUNT).alias("n_stores_mean"),
        )
    )
