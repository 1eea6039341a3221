"""Readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.operators.ranges import spread
from bandcast.sources.tables import table_path

# Lower than Spark's 64 MB default because executors hold several copies of each batch off-heap.
ARROW_BATCH_BYTES = 8 << 20
_BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a table, with enough partitions to use every core.

    Also set the session's Arrow batch size to suit long texts, unless it is already configured.
    """
    if spark.conf.get(_BATCH_SIZE_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONFIG_KEY, ARROW_BATCH_BYTES)
    return spread(spark.read.parquet(table_path(data_dir, table_name)))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read a 0/1 column of the ``labels`` table as (doc_id, label), with one row per document.

    Rows with null ids or values other than 0 and 1 are dropped, as are documents whose labels conflict.
    """
    return (
        spark.read.parquet(table_path(data_dir, "labels"))
        .filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
