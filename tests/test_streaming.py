"""Streams end with the batch result, whatever the arrival order and wherever they are stopped."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from bandcast.operators import ranges
from bandcast.sources.files import Files
from bandcast.sources.versioned import VersionedTable
from bandcast.streaming import jobs, jobs_sql
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.tables import write_table

STREAMING_JOBS = {
    jobs.stream_csv_ingest: ("history_csv", jobs_sql.INGESTED_RECORDS),
    jobs.stream_panel_upsert: ("price_history", jobs_sql.LATEST_VERSIONS),
    jobs.stream_recent_prices: ("price_history", jobs_sql.RECENT_PRICES),
    jobs.stream_daily_means: ("price_history", jobs_sql.DAILY_MONITOR),
    jobs.stream_run_iou: ("price_history", jobs_sql.DAILY_RUN_IOU),
    jobs.stream_band_scoring: ("scoring_rows", jobs_sql.REPAIRED_MODEL_BANDS),
}


class FileArrivalSimulator:
    """A data folder into which one table's shuffled rows arrive in three files."""

    def __init__(self, folder, tables, streamed):
        self.data_dir = str(folder / "data")
        self.output_dir = str(folder / "output")
        self._inbox = folder / "data" / f"{streamed}.parquet"
        self._name = streamed
        self._rows = random.Random(3).sample(tables[streamed], len(tables[streamed]))
        for name in tables.keys() - {streamed}:
            write_table(folder / "data" / f"{name}.parquet", name, tables[name])

    def arrive(self, number):
        write_table(
            self._inbox / f"{number}.parquet", self._name, self._rows[number::3]
        )


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stream_of_one_file(spark, small_dir, job):
    assert_same_rows(job(spark, small_dir), run_sql(small_dir, STREAMING_JOBS[job][1]))


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stops_around_a_commit_lose_and_repeat_nothing(
    spark, awkward, tmp_path, monkeypatch, job
):
    streamed, statement = STREAMING_JOBS[job]
    deliveries = FileArrivalSimulator(tmp_path, awkward, streamed)
    publish = Files.publish

    def stop_before(*_):
        raise InterruptedError

    def stop_after(*arguments):
        publish(*arguments)
        raise InterruptedError

    for number, stop in enumerate([stop_before, stop_after]):
        deliveries.arrive(number)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Files, "publish", stop)
            job(spark, deliveries.data_dir, deliveries.output_dir)
    deliveries.arrive(2)
    result = job(spark, deliveries.data_dir, deliveries.output_dir)
    assert_same_rows(result, run_sql(deliveries.data_dir, statement))


def test_ingest_takes_each_line_once_across_restarts(spark, awkward, tmp_path):
    deliveries = FileArrivalSimulator(tmp_path, awkward, "history_csv")
    for number in range(3):
        deliveries.arrive(number)
        records = jobs.stream_csv_ingest(
            spark, deliveries.data_dir, deliveries.output_dir
        )
    assert_same_rows(records, run_sql(deliveries.data_dir, jobs_sql.INGESTED_RECORDS))

    lines = [line["line_text"] for line in awkward["history_csv"]]
    rejected = VersionedTable(spark, f"{deliveries.output_dir}/rejected").read()
    assert rejected.count() + records.count() == sum(
        line not in ("", lines[0]) for line in lines
    )


def test_undated_rows_are_set_aside_once(spark, awkward, awkward_dir, tmp_path):
    for _ in range(2):
        jobs.stream_panel_upsert(spark, awkward_dir, str(tmp_path))
    undated = spark.read.parquet(f"{tmp_path}/undated")
    assert undated.count() == sum(row["dt"] is None for row in awkward["price_history"])


def test_upserts_sort_a_bounded_share_of_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MAX_SORTED_ROWS", 100)
    rows = spark.range(3_000, numPartitions=1).selectExpr(
        "id AS line_no",
        "id AS product_id",
        "date_from_unix_date(id % 9) AS dt",
        "1L AS n_versions",
    )
    latest = jobs._get_latest_versions(rows)
    assert "Sort" not in get_physical_plan(latest).partition("Exchange")[2]
    sizes = latest.rdd.glom().map(len).collect()
    assert sum(sizes) == 3_000 and max(sizes) < 150
