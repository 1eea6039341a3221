"""Tests that sketches and samples stay within their documented error bounds."""

import math

import numpy as np
import pytest

from bandcast.operators.sampling import draw_rows
from bandcast.plans import coverage, exploration, features
from bandcast.sources.tables import read_history
from tests.compare import assert_same_rows, read_cte, to_sorted_pandas


def assert_near_quantile(estimate, values, quantile):
    sorted_values = np.sort(values)
    min_rank = max(math.floor((quantile - 0.001) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.001) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_category_widths(spark, awkward_dir):
    history = read_cte(
        awkward_dir, "history", "third_category_id, price_p95 - price_p05 AS width"
    )
    widths = dict(list(history.dropna().groupby("third_category_id").width))
    estimates = features.approx_category_widths(spark, awkward_dir).collect()
    assert {row[0] for row in estimates} == widths.keys()
    for category, n_widths, median in estimates:
        assert n_widths == len(widths[category])
        assert_near_quantile(median, widths[category], 0.5)


def test_column_quartiles(spark, awkward_dir, empty_dir):
    history = read_cte(
        awkward_dir, "history", "*, price_p95 - price_p05 AS price_range"
    )
    estimates = exploration.approx_column_quartiles(spark, awkward_dir).collect()
    assert len(estimates) == 8
    for name, n_values, min_value, *quartiles, max_value in estimates:
        values = history[name].dropna()
        assert (n_values, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, values, quantile)

    empty_estimates = exploration.approx_column_quartiles(spark, empty_dir).collect()
    assert [row[1:] for row in empty_estimates] == [(0, *[None] * 5)] * 8


def test_coverage(spark, medium_dir):
    history = read_cte(medium_dir, "positive")
    scoring = read_cte(medium_dir, "scoring")
    estimates = coverage.approx_coverage(spark, medium_dir).collect()
    groups = {
        *history.management_group_id.dropna(),
        *scoring.management_group_id.dropna(),
    }
    assert {row[0] for row in estimates} == groups
    for group, n_history, n_scoring, *product_counts in estimates:
        history_ids, scoring_ids = (
            t.product_id[t.management_group_id == group] for t in (history, scoring)
        )
        exact = [
            set(history_ids),
            set(scoring_ids),
            {*history_ids, *scoring_ids},
            set(scoring_ids) - set(history_ids),
        ]
        assert (n_history, n_scoring) == (len(history_ids), len(scoring_ids))
        assert product_counts == pytest.approx(list(map(len, exact)), rel=0.05, abs=2)


def test_sample_is_uniform_subset_of_input(spark, medium_dir):
    sample = to_sorted_pandas(exploration.sample_rows(spark, medium_dir))
    valid = read_cte(medium_dir, "valid", ", ".join(sample.columns))
    is_sampled = valid.line_no.isin(sample.line_no)
    assert len(sample) == 5_000
    assert sample.equals(valid[is_sampled].reset_index(drop=True))
    for sort_column in ("line_no", "price_p05"):
        deciles = np.array_split(
            is_sampled[valid[sort_column].argsort(kind="stable")].to_numpy(), 10
        )
        assert [decile.sum() / 5_000 for decile in deciles] == pytest.approx(
            [0.1] * 10, abs=0.025
        )


def test_sample_ignores_partitioning_and_returns_all_rows_of_small_table(
    spark, small_dir
):
    history_df = read_history(spark, small_dir)
    assert_same_rows(
        draw_rows(history_df.repartition(5), 100), draw_rows(history_df, 100)
    )
    assert_same_rows(draw_rows(history_df, 10**6), history_df)
