"""Evaluation of each forecasting run's predicted bands against historical actuals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandcast.functions.bands import Band, pinball_loss
from bandcast.functions.numeric import indicator
from bandcast.operators.cleaning import split_at_cutoff
from bandcast.operators.coverage import IS_NEW, distinct_products
from bandcast.operators.ranges import number_rows
from bandcast.schema import (
    CUTOFF,
    DATE_COL,
    FINEST_CATEGORY,
    HIGH,
    LINE_NO,
    LOW,
    PREDICTED_PRICES,
    PRODUCT_ID,
    QUANTILE_LEVELS,
    RUN_ID,
)
from bandcast.session import run_concurrently
from bandcast.sources.workspace import materialize


def join_bands_to_actuals(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Inner join complete predicted bands to the history rows that have both prices."""
    complete_df = predictions.filter(Band.of(PREDICTED_PRICES).complete)
    return history.filter(Band.of().complete).join(complete_df, LINE_NO)


def rank_runs(
    predictions: DataFrame, history: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Rank runs by mean IoU of their raw bands, with total, unmatched, scored and skipped counts."""
    totals_df = (
        predictions.join(history, LINE_NO, "left")
        .groupBy(RUN_ID)
        .agg(
            F.count("*").alias("n_bands"),
            F.count_if(F.isnull(PRODUCT_ID)).alias("n_unmatched"),
            F.count_if(F.col(DATE_COL) >= cutoff).alias("n_delivered"),
            *Band.of().iou_summary(Band.of(PREDICTED_PRICES)),
        )
    )
    _, holdout_df = split_at_cutoff(history, cutoff)
    runs_df, n_expected = run_concurrently(
        predictions.sparkSession, lambda: materialize(totals_df), holdout_df.count
    )
    sort_keys = [F.coalesce(-F.round("mean_iou", 12), F.lit(1.0)), RUN_ID]
    return number_rows(runs_df, sort_keys, "place").select(
        RUN_ID,
        "n_bands",
        "n_unmatched",
        "n_scored",
        (n_expected - F.col("n_delivered")).alias("n_skipped"),
        "mean_iou",
        (F.col("place") + 1).cast("int").alias("run_rank"),
    )


def overlap_by_segment(
    predictions: DataFrame, history: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute mean IoU and widths of repaired bands per run, finest category and new-product flag."""
    actual = Band.of()
    repaired = Band.of(PREDICTED_PRICES).repaired()
    metrics = {
        "mean_iou": actual.iou(repaired),
        "mean_true_width": actual.width,
        "mean_pred_width": repaired.width,
    }
    # Pre-aggregate by product so that products with many rows do not skew the join below.
    product_totals_df = (
        join_bands_to_actuals(predictions, history)
        .filter(F.col(FINEST_CATEGORY).isNotNull())
        .groupBy(RUN_ID, FINEST_CATEGORY, PRODUCT_ID)
        .agg(
            F.count("*").alias("n"),
            *(F.sum(expr).alias(name) for name, expr in metrics.items()),
        )
    )
    pre_cutoff_df, _ = split_at_cutoff(history, cutoff)
    known_products_df = distinct_products(pre_cutoff_df).withColumn(
        "known", F.lit(True)
    )
    return (
        product_totals_df.join(known_products_df, PRODUCT_ID, "left")
        .groupBy(RUN_ID, FINEST_CATEGORY, F.isnull("known").alias(IS_NEW))
        .agg(
            F.sum("n").alias("n_scored"),
            *((F.sum(m) / F.sum("n")).alias(m) for m in metrics),
        )
    )


def iou_by_day(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the mean IoU of the repaired bands per run and day."""
    by_run_and_day = (
        join_bands_to_actuals(predictions, history)
        .filter(F.col(DATE_COL).isNotNull())
        .groupBy(RUN_ID, DATE_COL)
    )
    return by_run_and_day.agg(
        *Band.of().iou_summary(Band.of(PREDICTED_PRICES).repaired())
    )


def losses_by_day(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each raw bound's pinball loss and the share of actuals below it, per run and day."""
    actual = Band.of()
    predicted = Band.of(PREDICTED_PRICES)
    by_run_and_day = (
        join_bands_to_actuals(predictions, history)
        .filter(F.col(DATE_COL).isNotNull())
        .groupBy(RUN_ID, DATE_COL)
    )
    return by_run_and_day.agg(
        F.count("*").alias("n_scored"),
        F.avg(pinball_loss(actual.low, predicted.low, QUANTILE_LEVELS[LOW])).alias(
            "loss_p05"
        ),
        F.avg(pinball_loss(actual.high, predicted.high, QUANTILE_LEVELS[HIGH])).alias(
            "loss_p95"
        ),
        F.avg(indicator(actual.low < predicted.low)).alias("share_below_p05"),
        F.avg(indicator(actual.high < predicted.high)).alias("share_below_p95"),
    )
