"""End-to-end tests for the forecast jobs."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from bandcast import cli
from bandcast.plans import features, ingest_sql
from bandcast.schema import TREE_NODES_SCHEMA
from tests.compare import run_sql


def mean_iou(actuals, low, high):
    intersection = (
        np.minimum(actuals.price_p95, high) - np.maximum(actuals.price_p05, low) + 2e-6
    ).clip(0)
    union = (actuals.price_p95 - actuals.price_p05) + (high - low) + 4e-6 - intersection
    return (intersection / union.clip(1e-6)).mean()


def calibrated(bands, shift_pct, width_pct):
    low = np.minimum(bands.raw_p05, bands.raw_p95).clip(0.01)
    high = np.maximum(bands.raw_p95, low + 0.01)
    centre = (low + high) / 2 * (1 + shift_pct / 100)
    half_width = (high - low) * width_pct / 200
    calibrated_low = (centre - half_width).clip(0.01)
    return calibrated_low, np.maximum(centre + half_width, calibrated_low + 0.01)


def test_cli_writes_single_submission_from_csv_files(
    spark, awkward, awkward_dir, tmp_path
):
    for table in ("history_csv", "scoring_csv"):
        (tmp_path / table).mkdir()
        for file_name, lines in (
            pd.DataFrame(awkward[table]).groupby("file_name").line_text
        ):
            (tmp_path / table / file_name).write_text("\n".join(lines) + "\n")
    output_dir = tmp_path / "results"
    output_dir.mkdir()
    (output_dir / "submission.csv").write_text(
        "an earlier submission, made up for the test"
    )

    cli.main(
        [
            "forecast_files",
            f"--history={tmp_path}/history_csv",
            f"--scoring={tmp_path}/scoring_csv",
            f"--output={output_dir}",
            "--boosting=rounds=6,learning_rate=0.3,max_leaves=4,lookahead=3",
        ]
    )
    submission = pd.read_csv(output_dir / "submission.csv")
    n_accepted = len(run_sql(awkward_dir, ingest_sql.SCORING_RECORDS))
    assert list(submission.columns) == ["row_id", "price_p05", "price_p95"]
    assert submission.row_id.tolist() == list(range(n_accepted))
    assert submission.price_p05.between(0.01, submission.price_p95 - 0.01 + 1e-12).all()
    assert len(pq.read_table(output_dir / "scoring" / "rejected")) > 0


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert len(cli.discover_jobs()) > 90 and all(
        name in help_text for name in cli.discover_jobs()
    )
