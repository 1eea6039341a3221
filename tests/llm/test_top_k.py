import math
import random

import pytest
from pyspark.sql import functions as F

from bandcast.llm import jobs, jobs_sql, top_k
from bandcast.llm.top_k import quantize, top_k_search
from bandcast.session import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns


def search(spark, queries, candidates, k, n_lists=2):
    dfs = (
        with_conflicting_columns(
            create_small_df(spark, rows, "vec_id long, vector array<long>"), "score"
        )
        for rows in (queries, candidates)
    )
    return sorted(
        top_k_search(*(df.repartition(3) for df in dfs), k, n_lists).collect()
    )


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        others = (row for row in candidates if row[0] != query_id)
        ranked = sorted(
            (-sum(map(int.__mul__, query, row[1])), row[0]) for row in others
        )
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "n_lists, limit", [(1, 100), (2, 1), (3, 100), (4, 2**28), (12, 3)]
)
def test_search_is_exact_with_ties_negative_scores_and_large_numbers(
    spark, n_lists, limit
):
    rng = random.Random(n_lists)
    rows = [
        (vec_id, [rng.randint(-limit, limit) for _ in range(8)])
        for vec_id in range(300)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(300, 450)]
    assert search(spark, rows[::9], rows, 5, n_lists) == brute_force_top_k(
        rows[::9], rows, 5
    )


def test_results_are_independent_of_block_and_tile_sizes(spark, monkeypatch):
    for name, value in {
        "MAX_BLOCK_VALUES": 60,
        "TILE_QUERIES": 4,
        "TILE_CANDIDATES": 3,
    }.items():
        monkeypatch.setattr(top_k, name, value)
    rng = random.Random(0)
    rows = [(vec_id, [rng.randint(1, 9) for _ in range(4)]) for vec_id in range(100)]
    queries = [(vec_id, [-x for x in vector]) for vec_id, vector in rows[::3]]
    assert search(spark, queries, rows, 4) == brute_force_top_k(queries, rows, 4)


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [1] * 50_000)]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (7, [2**62, 1])]
    actual = search(spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 9)
    assert actual == brute_force_top_k(valid_rows[:2] + valid_rows[3:], valid_rows, 9)


@pytest.mark.parametrize(
    "queries, candidates", [([], [(1, [1])]), ([(1, [1])], []), ([], [])]
)
def test_empty_tables(spark, queries, candidates):
    assert search(spark, queries, candidates, 3) == []


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [[0.999, -0.001], [1.0, None], [math.nan], [-math.inf], None]
    df = create_small_df(spark, zip(vectors), "embedding array<float>")
    actual = [row[0] for row in df.select(quantize(F.col("embedding"), 256)).collect()]
    assert actual == [[255, -1], None, None, None, None]


def test_nearest_vectors_job_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, jobs_sql.NEAREST_VECTORS)
    assert_same_rows(jobs.nearest_vectors(spark, medium_dir), expected)
