"""Last-price jobs: the snapshot, and the baseline forecast that carries its prices forward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.ml.forecaster import BandForecaster, CarriedBands
from bandcast.operators.cleaning import split_at_cutoff
from bandcast.operators.last_prices import (
    COLD_START,
    LastPriceEstimator,
    get_latest_observations,
)
from bandcast.operators.rolling import Origins, backtest_origins
from bandcast.operators.series import filter_usable_rows
from bandcast.operators.snapshots import IncrementalSnapshot
from bandcast.schema import CUTOFF, LAST_PRICES, LINE_NO, PRODUCT_ID
from bandcast.sources.submission import (
    PARTS_NAME,
    read_submission,
    write_submission_parts,
)
from bandcast.sources.tables import read_history, read_scoring
from bandcast.sources.workspace import resolve_output_dir, store


def last_price_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's last usable band to the ``snapshot`` table."""
    snapshot_df = get_latest_observations(
        filter_usable_rows(read_history(spark, data_dir))
    )
    return store(snapshot_df, f"{resolve_output_dir(spark, output_dir)}/snapshot")


def snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write the snapshot as of the cutoff, upsert the later rows, and return it with ``change_kind``."""
    initial_df, batch_df = split_at_cutoff(read_history(spark, data_dir), cutoff)
    snapshot = IncrementalSnapshot(
        spark, f"{resolve_output_dir(spark, output_dir)}/snapshot"
    )
    snapshot.write(initial_df)
    snapshot.merge(batch_df)
    return snapshot.read()


def cold_start_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product's last band to each scoring row, falling back to the historical medians."""
    model = LastPriceEstimator().fit(read_history(spark, data_dir))
    priced_df = model.transform(read_scoring(spark, data_dir))
    return priced_df.select(LINE_NO, PRODUCT_ID, *LAST_PRICES, COLD_START)


def last_price_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Evaluate the last pre-cutoff band on the later rows, for known and cold-start products."""
    train_df, test_df = split_at_cutoff(read_history(spark, data_dir), cutoff)
    cohort = F.when(F.col(COLD_START), "cold").otherwise("known").alias("cohort")
    predictions_df = LastPriceEstimator().fit(train_df).transform(test_df)
    iou_aggs = Band.of().iou_summary(Band.of(LAST_PRICES))
    return predictions_df.groupBy(cohort).agg(F.count("*").alias("n_rows"), *iou_aggs)


def last_price_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write a ``submission`` of calibrated last bands as the baseline for model comparison."""
    model = BandForecaster(CarriedBands(), cutoff).fit(read_history(spark, data_dir))
    predictions_df = model.transform(read_scoring(spark, data_dir))
    folder = resolve_output_dir(spark, output_dir)
    write_submission_parts(predictions_df, folder)
    return read_submission(spark, f"{folder}/{PARTS_NAME}")


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Evaluate last bands over the 14 days after each of nine cutoffs to assess score stability."""
    return backtest_origins(read_history(spark, data_dir), Origins.around(cutoff))
