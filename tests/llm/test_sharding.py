import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bandcast.llm import jobs
from bandcast.llm.sharding import assign_shards, write_shards
from bandcast.session import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    records,
    read_parquet_records,
    with_conflicting_columns,
)


def reference_shard_assignments(sizes, n_shards):
    assignments = []
    row_counts = Counter()
    offset = 0
    total = max(sum(sizes), 1)
    for size in sizes:
        shard = min((2 * offset + size) * n_shards // (2 * total), n_shards - 1)
        assignments.append((shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


def collect_in_shard_order(df):
    return sorted(records(df), key=lambda row: (row["shard"], row["slot"]))


def shard_rows(spark, rows, n_shards):
    df = with_conflicting_columns(
        create_small_df(spark, rows, "id long, n long"), "size", "Shard"
    )
    return assign_shards(df, F.col("n"), ["id"], n_shards)


def test_shards_match_sequential_prefix_sum_with_skewed_and_null_keys(spark):
    rng = random.Random(0)
    keys = [None] * 9_000 + [7] * 9_000 + list(range(12_000))
    rng.shuffle(keys)
    sharded_df = shard_rows(
        spark, [(key, rng.choice([None, -1, 0, 5, 900])) for key in keys], 24
    )
    actual = collect_in_shard_order(sharded_df)
    assert [row["id"] for row in actual] == sorted(
        keys, key=lambda key: -1 if key is None else key
    )
    sizes = [max(row["n"] or 0, 0) for row in actual]
    assert [
        (row["shard"], row["slot"]) for row in actual
    ] == reference_shard_assignments(sizes, 24)
    assert preserves_conflicting_columns(actual) and "Shard" not in actual[0]
    max_partition_rows = (
        sharded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < 4_500


@pytest.mark.parametrize("sizes", [[], [0, 0], [1, 10**17, 1]])
def test_handles_empty_input_and_zero_or_huge_sizes(spark, sizes):
    actual = collect_in_shard_order(shard_rows(spark, list(enumerate(sizes)), 1_000))
    assert [
        (row["shard"], row["slot"]) for row in actual
    ] == reference_shard_assignments(sizes, 1_000)


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90), F.lit(1), ["id"], 3), str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    ids = [pq.read_table(file)["id"].to_pylist() for file in files]
    assert ids == [list(range(start, start + 30)) for start in (0, 30, 60)]


def test_large_shard_is_written_by_multiple_tasks(spark, tmp_path):
    sharded_df = assign_shards(spark.range(90), F.lit(1), ["id"], 1)
    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=30)
    files = sorted(tmp_path.glob("out/shard=0/*.parquet"))
    ids = [pq.read_table(file)["id"].to_pylist() for file in files]
    assert ids == [list(range(start, start + 30)) for start in (0, 30, 60)]
    assert len({file.name.split("-")[1] for file in files}) == 3


def test_sharding_job_balances_documents_by_size(spark, medium_dir):
    texts = [
        row["text"].encode() for row in read_parquet_records(medium_dir, "documents")
    ]
    actual = collect_in_shard_order(jobs.document_shards(spark, medium_dir))
    assert [(row["size"], row["text_crc32"]) for row in actual] == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    assignments = reference_shard_assignments([row["size"] for row in actual], 24)
    assert [(row["shard"], row["slot"]) for row in actual] == assignments


def test_sharding_job_handles_null_empty_long_and_duplicate_texts(spark, tmp_path):
    df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents()), "size", "shard"
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_in_shard_order(jobs.document_shards(spark, str(tmp_path)))
    expected = [
        (doc_id, len((text or "").encode()) + 8)
        for doc_id, text in make_edge_case_documents()
    ]
    assert Counter((row["doc_id"], row["size"]) for row in actual) == Counter(expected)
    assignments = reference_shard_assignments([row["size"] for row in actual], 24)
    assert [(row["shard"], row["slot"]) for row in actual] == assignments
