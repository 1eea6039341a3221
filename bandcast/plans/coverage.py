"""Jobs that measure how well the price history covers the scoring products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.operators import coverage
from bandcast.schema import DATE_COL, LINE_NO, MANAGEMENT_GROUP, PRODUCT_ID
from bandcast.sources.tables import read_history, read_scoring
from bandcast.sources.workspace import resolve_output_dir, store_all


def product_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as present in the history, the scoring rows, or both."""
    return coverage.classify_product_membership(
        read_history(spark, data_dir), read_scoring(spark, data_dir)
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scoring products with and without price history."""
    return coverage.coverage_counts(
        read_history(spark, data_dir), read_scoring(spark, data_dir)
    )


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate known, scoring and new product counts per management group using sketches."""
    history = read_history(spark, data_dir)
    scoring = read_scoring(spark, data_dir)
    return coverage.approx_coverage_counts(history, scoring, MANAGEMENT_GROUP)


def new_product_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag scoring rows with no history, and write ``known_products`` and ``new_products``."""
    history = read_history(spark, data_dir)
    scoring = read_scoring(spark, data_dir)
    flagged_df = coverage.flag_new_products(scoring, history)
    is_new = F.col(coverage.IS_NEW)
    known_df, new_df = store_all(
        resolve_output_dir(spark, output_dir),
        known_products=flagged_df.filter(~is_new),
        new_products=flagged_df.filter(is_new),
    )
    return known_df.union(new_df).select(LINE_NO, PRODUCT_ID, DATE_COL, is_new)


def store_coverage_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare store count statistics between the history and new products."""
    return coverage.describe_cohorts(
        read_history(spark, data_dir), read_scoring(spark, data_dir)
    )
