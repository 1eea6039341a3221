"""Tests for job output files, including idempotent reruns and recovery from interruptions."""

import csv
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bandcast.operators.cleaning import split_at_cutoff
from bandcast.operators.snapshots import IncrementalSnapshot
from bandcast.plans import (
    baseline,
    baseline_sql,
    coverage,
    coverage_sql,
    exploration,
    exploration_sql,
    ingest,
    panel,
    runs,
)
from bandcast.schema import HISTORY_SCHEMA
from bandcast.session import create_small_df
from bandcast.sources import workspace
from bandcast.sources.files import Files
from bandcast.sources.tables import read_history
from bandcast.sources.versioned import VersionedTable, upsert_by_key
from tests.compare import assert_same_rows, run_sql, to_sorted_pandas
from tests.tables import write_tables


def test_temporal_split_writes_all_columns_and_matches_summary(
    spark, awkward_dir, tmp_path
):
    summary_df = panel.temporal_split(spark, awkward_dir, str(tmp_path))
    for name, n_rows, _, min_dt, max_dt in summary_df.where(
        "split_name <> 'undated'"
    ).collect():
        split_table = pq.read_table(tmp_path / name)
        dates = split_table["dt"].to_pylist()
        assert split_table.column_names == HISTORY_SCHEMA.names
        assert (len(dates), min(dates), max(dates)) == (n_rows, min_dt, max_dt)


def test_every_row_is_clean_or_quarantined(spark, awkward, awkward_dir, tmp_path):
    panel.clean_price_bands(spark, awkward_dir, str(tmp_path))
    clean_pdf, quarantine_pdf = (
        pq.read_table(tmp_path / name).to_pandas() for name in ("clean", "quarantine")
    )
    assert list(clean_pdf.columns) == HISTORY_SCHEMA.names
    assert clean_pdf.price_p05.between(1e-9, clean_pdf.price_p95).all()
    assert set(quarantine_pdf.verdict) == {"missing", "nonpositive", "crossed"}
    assert len(clean_pdf) + len(quarantine_pdf) == len(awkward["price_history"])


def test_panel_files_are_globally_sorted(spark, awkward_dir, tmp_path):
    panel.ordered_panel(spark, awkward_dir, str(tmp_path))
    files = sorted((tmp_path / "panel").glob("*.parquet"))
    positions = pa.concat_tables(map(pq.read_table, files))[
        "panel_position"
    ].to_pylist()
    assert len(files) > 4
    assert positions == list(range(len(positions)))


def test_new_and_known_products_are_written_separately(spark, awkward_dir, tmp_path):
    flags_df = coverage.new_product_flags(spark, awkward_dir, str(tmp_path))
    for name, is_new in [("new_products", True), ("known_products", False)]:
        expected_df = flags_df.where(F.col("is_new_product") == is_new).select(
            "line_no"
        )
        assert_same_rows(
            pq.read_table(tmp_path / name, columns=["line_no"]), expected_df
        )


def test_exploration_report_writes_all_tables(spark, small_dir, tmp_path):
    exploration.exploration_report(spark, small_dir, str(tmp_path))
    queries = vars(exploration_sql) | vars(coverage_sql)
    assert len(list(tmp_path.iterdir())) == 7
    for path in tmp_path.iterdir():
        assert_same_rows(
            pq.read_table(path), run_sql(small_dir, queries[path.name.upper()])
        )


def test_csv_load_overwrites_previous_output_and_saves_rejected_lines(
    spark, awkward, awkward_dir, small_dir, tmp_path
):
    ingest.load_history_csv(spark, small_dir, str(tmp_path))
    records_df = ingest.load_history_csv(spark, awkward_dir, str(tmp_path))
    accepted_line_nos = set(to_sorted_pandas(records_df).line_no)
    header = awkward["history_csv"][0]["line_text"]
    assert pq.read_table(tmp_path / "rejected").sort_by("line_no").to_pylist() == [
        line
        for line in awkward["history_csv"]
        if line["line_no"] not in accepted_line_nos
        and line["line_text"] not in ("", header)
    ]


def test_submission_writes_are_lossless_and_idempotent(spark, tmp_path):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1 / 3, None, float("nan")]
    bands = [
        {
            "line_no": -n,
            "run_id": 1 + n // 9_000,
            "pred_p05": values[n % 6],
            "pred_p95": n / 7,
        }
        for n in range(9_003)
    ]
    data_dir = write_tables(tmp_path / "data", run_bands=bands)
    output_dir = tmp_path / "out"
    runs.write_submission_files(spark, data_dir, str(output_dir))
    first_output = {path: path.read_text() for path in output_dir.glob("*/[!.]*")}
    runs.write_submission_files(spark, data_dir, str(output_dir))
    assert {
        path: path.read_text() for path in output_dir.glob("*/[!.]*")
    } == first_output
    assert set(first_output) == {
        output_dir / f"run_id={run}" / "submission.csv" for run in (1, 2)
    }

    header, *rows = csv.reader(
        first_output[output_dir / "run_id=1" / "submission.csv"].splitlines()
    )
    assert header == ["row_id", "price_p05", "price_p95"]
    assert [
        (int(i), float(low) if low else None, float(high)) for i, low, high in rows
    ] == [
        (8_999 - n, values[n % 6] if n % 6 < 4 else None, n / 7)
        for n in reversed(range(9_000))
    ]


def test_submission_part_files_have_headers_and_are_sorted_by_row_id(
    spark, medium_dir, tmp_path
):
    n_rows = baseline.last_price_forecast(spark, medium_dir, str(tmp_path)).count()
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("submission/*.csv"))
    ]
    assert len(parts) > 1 and {part[0] for part in parts} == {
        "row_id,price_p05,price_p95"
    }
    assert [int(line.split(",")[0]) for part in parts for line in part[1:]] == list(
        range(n_rows)
    )


def test_snapshot_merge_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    initial_df, updates_df = split_at_cutoff(read_history(spark, awkward_dir))
    snapshot = IncrementalSnapshot(spark, str(tmp_path))
    snapshot.write(initial_df)
    initial_snapshot = snapshot.read().toArrow()

    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "publish", fail_publish)
        snapshot.merge(updates_df)
    assert_same_rows(snapshot.read(), initial_snapshot)

    snapshot.merge(split_at_cutoff(updates_df, date(2024, 5, 11))[0])
    for _ in range(2):
        snapshot.merge(updates_df)
        assert_same_rows(
            snapshot.read(), run_sql(awkward_dir, baseline_sql.SNAPSHOT_REFRESH)
        )


def test_materialize_writes_under_shared_root(spark):
    materialized_df = workspace.materialize(spark.range(3))
    root = workspace.get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch, master):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(spark)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def create_df(*rows):
        return create_small_df(spark, rows, "key int, value string")

    table = VersionedTable(
        spark, str(tmp_path), create_df().schema, partition=F.col("key") % 2
    )
    table.replace(create_df((1, "old"), (2, "old"), (3, "old")))
    before_df = table.read()
    table.merge(create_df((1, "new"), (5, "new")), upsert_by_key(["key"]))

    after_df = VersionedTable(spark, str(tmp_path)).read()
    assert sorted(after_df.collect()) == [
        (1, "new"),
        (2, "old"),
        (3, "old"),
        (5, "new"),
    ]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    assert {row.value for row in before_df.collect()} == {"old"}
