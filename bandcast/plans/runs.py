"""Jobs that evaluate, repair, calibrate and export bands from external forecasting runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bandcast.functions.bands import Band
from bandcast.operators import grading
from bandcast.operators.calibration import (
    apply_choices,
    choose_candidate,
    score_candidates,
)
from bandcast.schema import (
    CUTOFF,
    LINE_NO,
    MANAGEMENT_GROUP,
    PREDICTED_PRICES,
    PRICES,
    RUN_ID,
)
from bandcast.sources.submission import write_run_submissions
from bandcast.sources.tables import read_history, read_run_bands
from bandcast.sources.workspace import materialize, resolve_output_dir


def run_scores(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Rank runs by the mean IoU of their raw bands, and count unmatched and skipped rows."""
    return grading.rank_runs(*_read_bands_and_history(spark, data_dir), cutoff)


def iou_by_segment(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Aggregate each run's IoU and band widths by leaf category and new-product flag."""
    return grading.overlap_by_segment(*_read_bands_and_history(spark, data_dir), cutoff)


def quantile_loss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's pinball losses and hit rates for each day of the forecast horizon."""
    return grading.losses_by_day(*_read_bands_and_history(spark, data_dir))


def repair_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make every raw band positive, ordered and at least 0.01 wide."""
    raw_band = Band.of(PREDICTED_PRICES)
    columns = {**raw_band.repaired().named(), "was_crossed": raw_band.crossed}
    return (
        read_run_bands(spark, data_dir)
        .withColumns(columns)
        .select(RUN_ID, LINE_NO, *columns)
    )


def calibration_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run on all 451 combinations of midpoint shift and width multiplier."""
    return _score_calibration_grid(spark, data_dir, [RUN_ID])


def calibration_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's smallest calibration adjustment within tolerance of its best score."""
    return choose_candidate(
        _score_calibration_grid(spark, data_dir, [RUN_ID]), [RUN_ID]
    ).drop("n_scored")


def calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a calibration per run and management group, to check if one per run is enough."""
    group_cols = [RUN_ID, MANAGEMENT_GROUP]
    return choose_candidate(
        _score_calibration_grid(spark, data_dir, group_cols), group_cols
    ).drop("best_iou")


def calibrated_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each run's selected calibration to all its bands and compute per-row IoU."""
    bands_df, history_df = _read_bands_and_history(spark, data_dir)
    joined_df = materialize(
        bands_df.join(history_df.select(LINE_NO, *PRICES), LINE_NO, "left")
    )
    raw_band = Band.of(PREDICTED_PRICES)
    observed_cols = ("observed_p05", "observed_p95")
    grid_df = score_candidates(
        joined_df.filter(raw_band.complete & Band.of().complete), raw_band, [RUN_ID]
    )
    renamed_df = joined_df.withColumnsRenamed(dict(zip(PRICES, observed_cols)))
    calibrated_df = apply_choices(
        renamed_df, raw_band, choose_candidate(grid_df, [RUN_ID]), [RUN_ID]
    )
    return calibrated_df.select(
        RUN_ID, LINE_NO, *PRICES, Band.of(observed_cols).iou(Band.of()).alias("iou")
    )


def write_submission_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's raw bands as its own ``submission.csv``, and read the files back."""
    bands_df = read_run_bands(spark, data_dir).withColumnsRenamed(
        dict(zip(PREDICTED_PRICES, PRICES))
    )
    return write_run_submissions(
        materialize(bands_df), resolve_output_dir(spark, output_dir)
    )


def _read_bands_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_run_bands(spark, data_dir), read_history(spark, data_dir)


def _score_calibration_grid(
    spark: SparkSession, data_dir: str, by: list[str]
) -> DataFrame:
    matched_df = grading.join_bands_to_actuals(
        *_read_bands_and_history(spark, data_dir)
    ).dropna(subset=by)
    return score_candidates(matched_df, Band.of(PREDICTED_PRICES), by)
