"""Tests that small incremental updates read and write only a fraction of the stored state."""

from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bandcast.operators import snapshots
from bandcast.operators.snapshots import IncrementalSnapshot
from bandcast.sources.tables import read_history
from bandcast.sources.versioned import (
    RETAINED_VERSIONS,
    MergeOnReadTable,
    VersionedTable,
)
from bandcast.streaming import jobs
from tests.compare import get_physical_plan
from tests.tables import START_DATE, make_product_series, write_table, write_tables


def count_rows_by_version(table_dir):
    version_dirs = sorted(
        table_dir.glob("v*"), key=lambda path: int(path.name[1:].split("-")[0])
    )
    return [len(pq.read_table(version_dir)) for version_dir in version_dirs]


def test_merge_on_read_compacts_deltas_without_rewriting_base(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    base_df = spark.range(50_000).withColumn("n", F.col("id"))
    table = MergeOnReadTable(spark, str(tmp_path), base_df.schema, "id", sum_by_id)
    table.replace(base_df)
    base_files = set(table.read().inputFiles())
    for version in [*range(1, 13), 12]:
        table.add(spark.range(3).withColumn("n", F.lit(1).cast("long")), version)

    assert sorted(table.read().filter("id < 4").collect()) == [
        (0, 12),
        (1, 13),
        (2, 14),
        (3, 3),
    ]
    assert base_files < set(table.read().inputFiles())
    assert len(count_rows_by_version(tmp_path)) <= 4 + RETAINED_VERSIONS
    assert "LessThan(id,4)" in get_physical_plan(table.read().filter("id < 4"))


def test_writer_deletes_only_its_own_old_versions_and_lists_superseded_ones(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(9))
    table = VersionedTable(spark, str(tmp_path))
    for n_rows in range(1, 7):
        table.replace(spark.range(n_rows))
    assert count_rows_by_version(tmp_path) == [9, 4, 5, 6]
    assert len(table.superseded_folders()) == 3


def test_snapshot_merge_writes_only_upserted_products(spark, tmp_path, monkeypatch):
    def create_history_df(name, product_ids, day):
        start_date = START_DATE + timedelta(day)
        rows = [
            row
            for product_id in product_ids
            for row in make_product_series(product_id, [(day, 9.0)] * 2, start_date)
        ]
        return read_history(spark, write_tables(tmp_path / name, price_history=rows))

    snapshot = IncrementalSnapshot(spark, str(tmp_path / "snapshot"))
    snapshot.write(create_history_df("all", range(200), 1))
    snapshot.merge(create_history_df("few", [3, 500], 5))
    monkeypatch.setattr(snapshots, "MAX_LISTED_PRODUCTS", 1)
    snapshot.merge(create_history_df("more", [4, 500], 8))

    assert count_rows_by_version(tmp_path / "snapshot")[:2] == [200, 2]
    changed_df = snapshot.read().filter("change_kind <> 'unchanged'")
    assert sorted(
        changed_df.select("product_id", "price_p05_last", "change_kind").collect()
    ) == [
        (3, 5.0, "updated"),
        (4, 8.0, "updated"),
        (500, 8.0, "inserted"),
    ]


def test_small_micro_batch_does_not_rewrite_state_or_static_table(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    first_batch = [
        row
        for product_id in range(200)
        for row in make_product_series(product_id, [(1.0, 2.0)])
    ]
    second_batch = make_product_series(300, [(1.0, 2.0)])
    bands = [
        {**row, "run_id": 1, "pred_p05": 1.0, "pred_p95": 2.0}
        for row in first_batch + second_batch
    ]
    write_table(data_dir / "run_bands.parquet", "run_bands", bands)

    band_files_by_batch = []
    for file_index, rows in enumerate([first_batch, second_batch]):
        write_table(
            data_dir / f"price_history.parquet/{file_index}.parquet",
            "price_history",
            rows,
        )
        recent_df = jobs.stream_recent_prices(spark, str(data_dir), str(output_dir))
        scores_df = jobs.stream_run_iou(spark, str(data_dir), str(output_dir))
        band_files_by_batch.append(
            set((output_dir / "ordered_bands").rglob("*.parquet"))
        )

    assert (
        count_rows_by_version(output_dir / "recent_prices") == [200, 1]
        and recent_df.count() == 201
    )
    assert band_files_by_batch[0] == band_files_by_batch[1]
    assert scores_df.collect() == [(1, START_DATE, 201, 1.0)]
