"""Helpers to read tables as streams and write streams to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bandcast.operators.cleaning import null_non_finite
from bandcast.sources.files import Files
from bandcast.sources.tables import TABLE_SCHEMAS, table_path

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's Parquet files as a stream, replacing non-finite numbers with null."""
    path = table_path(data_dir, table_name)
    if Files(spark).is_file(path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # Pick up unprocessed files regardless of their modification time.
    return null_non_finite(reader.option("maxFileAge", "36500d").parquet(path))


def append_to_files(stream_df: DataFrame, base_dir: str, table_name: str) -> DataFrame:
    """Append available rows to a table. The sink's metadata log hides files from failed batches."""
    path = f"{base_dir}/{table_name}"
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path),
        base_dir,
        table_name,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    base_dir: str,
    checkpoint_name: str,
) -> None:
    """Call ``write_batch`` with each micro-batch and its id. A restart may replay the last one."""
    _run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        base_dir,
        checkpoint_name,
    )


def _run_available_now(
    writer: DataStreamWriter, base_dir: str, checkpoint_name: str
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{base_dir}/checkpoints/{checkpoint_name}"
    )
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()
