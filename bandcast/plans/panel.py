"""Jobs that split, clean, sort and audit the panel data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.operators.audit import audit_series, split_summary
from bandcast.operators.cleaning import (
    band_validation_status,
    normalize_types,
    split_at_cutoff,
)
from bandcast.operators.ranges import number_rows
from bandcast.operators.series import is_rare, series_order
from bandcast.schema import CUTOFF, DATE_COL, LINE_NO, PRICES, PRODUCT_ID, ROW_ID
from bandcast.sources.submission import assign_row_ids
from bandcast.sources.tables import read_history, read_scoring
from bandcast.sources.workspace import resolve_output_dir, store, store_all


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write the ``fit`` and ``validation`` tables and report the size and date range of each."""
    history = read_history(spark, data_dir)
    train_df, validation_df = split_at_cutoff(history, cutoff)
    store_all(
        resolve_output_dir(spark, output_dir), fit=train_df, validation=validation_df
    )
    return split_summary(history, cutoff)


def clean_price_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid bands to ``clean`` and invalid ones, with a failure reason, to ``quarantine``."""
    validated_df = read_history(spark, data_dir).withColumn(
        "verdict", band_validation_status()
    )
    is_valid = F.col("verdict") == "ok"
    clean_df, quarantine_df = store_all(
        resolve_output_dir(spark, output_dir),
        clean=validated_df.filter(is_valid).drop("verdict"),
        quarantine=validated_df.filter(~is_valid),
    )
    combined_df = clean_df.withColumn("verdict", F.lit("ok")).unionByName(quarantine_df)
    return combined_df.select(LINE_NO, PRODUCT_ID, DATE_COL, *PRICES, "verdict")


def ordered_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``panel`` with row numbers, globally sorted by product ID (as a string) and date."""
    position_cols = ("panel_position", "series_position")
    history = normalize_types(read_history(spark, data_dir))
    numbered_df = number_rows(
        history,
        series_order(),
        position_cols[1],
        within=[PRODUCT_ID],
        overall_position=position_cols[0],
    )
    path = f"{resolve_output_dir(spark, output_dir)}/panel"
    panel = store(numbered_df.sortWithinPartitions(position_cols[0]), path)
    return panel.select(LINE_NO, *position_cols, PRODUCT_ID, DATE_COL, *PRICES)


def panel_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per-product duplicates, gaps, late rows and category changes, which lags ignore."""
    return audit_series(read_history(spark, data_dir))


def rare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's row count and date range, flagging those with five rows or fewer."""
    by_product = read_history(spark, data_dir).groupBy(PRODUCT_ID)
    return by_product.agg(
        F.count("*").alias("n_rows"),
        is_rare(F.count("*")).alias("is_rare_product"),
        F.min(DATE_COL).alias("first_dt"),
        F.max(DATE_COL).alias("last_dt"),
    )


def scoring_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the scoring rows in file order, as required for a submission."""
    key_cols = (LINE_NO, PRODUCT_ID, DATE_COL)
    return assign_row_ids(read_scoring(spark, data_dir).select(*key_cols)).select(
        ROW_ID, *key_cols
    )
