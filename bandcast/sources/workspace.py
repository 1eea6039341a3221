"""Intermediate and output tables on the cluster's shared storage.

Results used by several steps are written out rather than cached: they survive executor loss, have
known size statistics, and let each step benefit from column pruning.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bandcast.session import run_concurrently
from bandcast.sources.files import Files, OwnFolder

# Computed doubles compress poorly with Snappy, Spark's default codec.
COMPRESSION = "zstd"
# Writer options for tables of mostly computed doubles, where repeated values are far apart.
HIGH_COMPRESSION_OPTIONS = {
    "parquet.compression.codec.zstd.level": 9,
    "parquet.page.size": 4 * 2**20,
    "parquet.page.row.count.limit": 2**19,
}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one on the default file system.

    A machine's own disk is accepted as the default only if the session runs on that one machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = Files(spark).default_temporary_root()
        if root.startswith("file:") and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
    return root.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> OwnFolder:
    """Create a shared scratch directory that is deleted when the application exits."""
    scratch_dir = Files(spark).make_folder(
        f"{get_shared_root(spark)}/bandcast-scratch/"
    )
    scratch_dir.remove_at_exit()
    return scratch_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared root."""
    return output_dir or f"{get_shared_root(spark)}/bandcast-output/{uuid.uuid4().hex}"


def store(table: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Write a table as Parquet, overwriting any existing data, and read it back."""
    table.write.mode("overwrite").options(**options).parquet(
        path, compression=COMPRESSION
    )
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to a scratch directory to compute it once and truncate its lineage."""
    return store(table, create_scratch_dir(table.sparkSession).path)


@contextmanager
def staged(table: DataFrame) -> Iterator[DataFrame]:
    """Materialize a table for the duration of a ``with`` block and delete the copy on exit."""
    scratch_dir = create_scratch_dir(table.sparkSession)
    try:
        yield store(table, scratch_dir.path)
    finally:
        scratch_dir.remove()


def store_all(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Write several tables concurrently with ``store``, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(store, table, f"{output_dir}/{name}") for name, table in tables.items()
    ]
    return run_concurrently(spark, *write_actions)
