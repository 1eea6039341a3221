"""Jobs that profile a delivery. Charts are drawn elsewhere; these tables hold their data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.operators import profiling, summaries
from bandcast.operators.cleaning import (
    keep_ordered_bands,
    null_non_finite,
    clean_history,
)
from bandcast.operators.sampling import draw_rows, get_product_price_history
from bandcast.plans import coverage
from bandcast.schema import (
    COVARIATES,
    DATE_COL,
    HUMIDITY,
    LINE_NO,
    PRICES,
    PRODUCT_ID,
    STORE_COUNT,
    TEMPERATURE,
    WEATHER,
)
from bandcast.session import run_concurrently
from bandcast.sources.tables import (
    read_history,
    read_positive_history,
    read_scoring,
    table_path,
)
from bandcast.sources.workspace import resolve_output_dir, store, store_all


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, gaps and distinct values of every column that the two tables really have."""
    tables = {
        name: null_non_finite(spark.read.parquet(table_path(data_dir, name)))
        for name in ("price_history", "scoring_rows")
    }
    shared = sorted(
        set.intersection(*(set(table.columns) for table in tables.values()))
    )
    history, scoring = (
        profiling.profile_columns(table).select(
            F.lit(name).alias("table_name"),
            "*",
            F.col("column_name").isin(shared).alias("in_both"),
        )
        for name, table in tables.items()
    )
    return history.union(scoring)


def interval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed bands with a non-positive bound or with no width."""
    return read_history(spark, data_dir).agg(*summaries.invalid_band_count_aggs())


def means_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the positive bands by promotion flag and by holiday flag."""
    return summaries.flag_means(read_positive_history(spark, data_dir))


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the positive bands of each day."""
    return summaries.day_means(read_positive_history(spark, data_dir))


def seasonal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the width of the positive bands by delivered weekday and by delivered month."""
    return summaries.seasonal_widths(read_positive_history(spark, data_dir))


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the level, spread and extremes of each product's ordered bands."""
    return summaries.product_statistics(
        keep_ordered_bands(read_history(spark, data_dir))
    )


def hierarchy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give size, prices and store coverage of each category at each of the four levels."""
    return summaries.hierarchy_statistics(
        keep_ordered_bands(read_history(spark, data_dir))
    )


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all bottoms, tops, midpoints and ranges, and the widths of the ordered bands."""
    band = Band.of()
    of_all_rows = {**band.named(), "price_mid": band.mid, "price_range": band.width}
    measures = {name: (value, 100) for name, value in of_all_rows.items()}
    measures["price_width"] = (F.when(~band.crossed, band.width), 50)
    return profiling.histograms(read_history(spark, data_dir), measures)


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all valid rows on three 100 by 100 grids, which replace scatter plots at scale."""
    band = Band.of()
    views = {
        "temperature_price": (F.col(TEMPERATURE), band.low),
        "bottom_top": (band.low, band.high),
        "stores_width": (F.col(STORE_COUNT), band.width),
    }
    return profiling.density_grids(clean_history(read_history(spark, data_dir)), views)


def product_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show one product's bottom price next to its lag, as a check by eye."""
    return get_product_price_history(read_positive_history(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 5,000 valid rows for charts; the same ones however the table is stored."""
    rows = clean_history(read_history(spark, data_dir))
    return draw_rows(
        rows.select(LINE_NO, PRODUCT_ID, *PRICES, STORE_COUNT, TEMPERATURE, HUMIDITY)
    )


def covariate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the covariates of history and scoring rows, to find where models extrapolate."""
    history = read_history(spark, data_dir)
    scoring = read_scoring(spark, data_dir)
    return profiling.compare_columns(history, scoring, COVARIATES)


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of prices, range, store coverage and weather in one pass."""
    band = Band.of()
    conditions = {name: F.col(name) for name in (STORE_COUNT, *WEATHER)}
    values = {**band.named(), "price_range": band.width, **conditions}
    return profiling.approx_quartiles(read_history(spark, data_dir), values)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standard profile of a new delivery, a table per part, and return its headlines."""
    folder = resolve_output_dir(spark, output_dir)

    def write(part: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return store(part(spark, data_dir), f"{folder}/{part.__name__}")

    def write_means() -> None:
        flags, days, seasons = summaries.compute_all_means(
            read_positive_history(spark, data_dir)
        )
        store_all(folder, means_by_flag=flags, daily_means=days, seasonal_width=seasons)

    parts = [coverage.coverage_report, coverage.store_coverage_cohorts]
    writes = [
        partial(write, part) for part in (*parts, price_histograms, product_trace)
    ]
    products = run_concurrently(spark, *writes, write_means)[0].first()

    band = Band.of()
    kept = band.low > 0
    return read_history(spark, data_dir).agg(
        *summaries.invalid_band_count_aggs(),
        F.count_if(kept).alias("n_kept"),
        F.count_distinct(F.when(kept, F.col(DATE_COL))).alias("n_days"),
        F.lit(products["n_history"]).cast("long").alias("n_history_products"),
        F.avg(F.when(kept, band.width)).alias("mean_width"),
        F.lit(products["n_scoring"]).cast("long").alias("n_scoring_products"),
        F.lit(products["n_new"]).cast("long").alias("n_new_products"),
    )
