"""Input table readers. NaN and infinite values are converted to null on read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bandcast import schema
from bandcast.operators.cleaning import keep_positive_prices, null_non_finite

TABLE_SCHEMAS: dict[str, StructType] = {
    "price_history": schema.HISTORY_SCHEMA,
    "scoring_rows": schema.SCORING_SCHEMA,
    "history_csv": schema.CSV_LINES_SCHEMA,
    "scoring_csv": schema.CSV_LINES_SCHEMA,
    "run_bands": schema.RUN_BANDS_SCHEMA,
    "tree_nodes": schema.TREE_NODES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table, which is a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return null_non_finite(_read_raw_table(spark, data_dir, table_name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observed bands, one row per input line."""
    return read_table(spark, data_dir, "price_history")


def read_positive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observed bands that have a positive lower bound."""
    # Predicate pushdown only works on the raw column, but that filter lets NaN and infinity through.
    prefiltered_df = keep_positive_prices(
        _read_raw_table(spark, data_dir, "price_history")
    )
    return keep_positive_prices(null_non_finite(prefiltered_df))


def read_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product-days to forecast."""
    return read_table(spark, data_dir, "scoring_rows")


def read_run_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bands predicted by external runs, deduplicated by run and history line."""
    # Partition by the history join key so that deduplication and the join share one shuffle.
    partitioned_df = read_table(spark, data_dir, "run_bands").repartition(
        schema.LINE_NO
    )
    return partitioned_df.dropDuplicates([schema.RUN_ID, schema.LINE_NO])


def _read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
