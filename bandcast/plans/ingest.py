"""CSV ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.schema import HISTORY_RECORD_SCHEMA, SCORING_RECORD_SCHEMA
from bandcast.session import run_concurrently
from bandcast.sources.csv_inferred import cells, infer_types, load_inferred
from bandcast.sources.csv_lines import audit_files, load_records, read_lines
from bandcast.sources.tables import table_path
from bandcast.sources.workspace import resolve_output_dir


def load_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load history CSVs into the typed ``records`` table; write malformed lines to ``rejected``."""
    lines = read_lines(spark, table_path(data_dir, "history_csv"))
    return load_records(
        lines, HISTORY_RECORD_SCHEMA, resolve_output_dir(spark, output_dir)
    ).records


def load_scoring_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load scoring CSVs into ``records`` with forecast row IDs; write bad lines to ``rejected``."""
    lines = read_lines(spark, table_path(data_dir, "scoring_csv"))
    output_root = resolve_output_dir(spark, output_dir)
    return load_records(
        lines, SCORING_RECORD_SCHEMA, output_root, with_row_ids=True
    ).records


def load_inferred_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both CSV datasets using their headers and inferred types; return a row per stored cell.

    Each dataset is written to its own directory, with typed ``records`` and ``rejected`` lines.
    """
    output_root = resolve_output_dir(spark, output_dir)

    def load_table(name: str) -> DataFrame:
        result = load_inferred(
            read_lines(spark, table_path(data_dir, name)), f"{output_root}/{name}"
        )
        return cells(result.records).select(F.lit(name).alias("table_name"), "*")

    history, scoring = run_concurrently(
        spark, lambda: load_table("history_csv"), lambda: load_table("scoring_csv")
    )
    return history.union(scoring)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header, empty, accepted and rejected lines in each input file."""
    history_audit, scoring_audit = (
        audit_files(read_lines(spark, table_path(data_dir, name)), schema).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, schema in [
            ("history_csv", HISTORY_RECORD_SCHEMA),
            ("scoring_csv", SCORING_RECORD_SCHEMA),
        ]
    )
    return history_audit.union(scoring_audit)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each history column's type from all its values and report the value counts by type."""
    return infer_types(
        read_lines(spark, table_path(data_dir, "history_csv")),
        HISTORY_RECORD_SCHEMA.names,
    )
