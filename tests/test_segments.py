"""Tests for anomalies, clusters, silhouettes and their output, using brute-force references."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bandcast.ml import silhouette
from bandcast.ml.isolation import IsolationForest, flag_anomalies
from bandcast.plans import segments, segments_sql
from bandcast.session import create_small_df
from tests.compare import assert_same_rows, read_cte, run_sql, to_sorted_pandas


def create_points_df(spark, points, groups=0, weights=1):
    columns = np.broadcast_arrays(
        np.arange(len(points)), *np.transpose(points), groups, weights
    )
    rows = zip(*(column.tolist() for column in columns))
    return create_small_df(
        spark, rows, "line_no long, x double, y double, g long, w long"
    )


def make_2d_isolation_forest():
    return IsolationForest({"x": F.col("x"), "y": F.col("y")}, seed=1)


def reference_forest_scores(points):
    rng = np.random.default_rng(5)
    path_lengths = np.zeros(len(points))

    def average_path_length(n):
        return 2 * (sum(1 / i for i in range(1, n)) - (n - 1) / n) if n else 0

    def add_path_lengths(sample, indices, depth):
        if depth == 8 or len(np.unique(sample, axis=0)) <= 1:
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(np.flatnonzero(np.ptp(sample, axis=0)))
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less, np.greater_equal):
            child_sample = sample[compare(sample[:, feature], threshold)]
            add_path_lengths(
                child_sample,
                indices[compare(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(100):
        add_path_lengths(
            rng.choice(points, 256, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / 100 / average_path_length(256))


def reference_silhouettes(points, groups):
    scores = np.zeros(len(points))
    for i, (point, group) in enumerate(zip(points, groups)):
        distances, same_group = np.linalg.norm(points - point, axis=1), groups == group
        if same_group.sum() > 1:
            a = distances[same_group].sum() / (same_group.sum() - 1)
            b = min(
                distances[groups == other].mean()
                for other in set(np.unique(groups)) - {group}
            )
            scores[i] = (b - a) / (max(a, b) or 1)
    return scores


def assert_converged_clusters(points, labels):
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.99
    assert (
        np.choose(labels, squared_distances.T).mean() < 0.7 * points.var(axis=0).sum()
    )


def test_injected_outliers_are_flagged_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    outliers = 12 * np.c_[np.cos(np.arange(10)), np.sin(np.arange(10))]
    df = create_points_df(spark, np.r_[outliers, rng.normal(size=(990, 2))])
    flagged_df = flag_anomalies(df, make_2d_isolation_forest(), ["line_no"])
    assert to_sorted_pandas(flagged_df).is_anomaly.tolist() == [1] * 10 + [0] * 990
    assert_same_rows(
        flag_anomalies(df.repartition(11), make_2d_isolation_forest(), ["line_no"]),
        flagged_df,
    )


@pytest.mark.parametrize("n_rows", [0, 1, 30])
def test_identical_rows_are_never_anomalies(spark, n_rows):
    df = create_points_df(spark, np.full((n_rows, 2), np.nan))
    rows = flag_anomalies(df, make_2d_isolation_forest(), []).collect()
    assert len(rows) == n_rows and all(
        0 < score <= 1 and not flag for score, flag in rows
    )


def test_anomalies_are_written_separately(spark, awkward_dir, tmp_path):
    anomalies_df = segments.price_anomalies(spark, awkward_dir, str(tmp_path)).where(
        "is_anomaly = 1"
    )
    output_table = pq.read_table(tmp_path / "anomalies", columns=["line_no"])
    assert_same_rows(output_table, anomalies_df.select("line_no"))


def test_cluster_density_counts_every_row_in_both_views(spark, small_dir):
    prices_pdf = read_cte(small_dir, "ordered", "product_id, price_p05, price_p95")
    products_pdf = to_sorted_pandas(
        segments.product_clusters(spark, small_dir), "product_id"
    )
    product_labels = prices_pdf.product_id.map(
        products_pdf.set_index("product_id").cluster_id
    )
    row_labels = to_sorted_pandas(
        segments.row_clusters(spark, small_dir)
    ).product_cluster
    views = {
        "product_means": (
            prices_pdf.groupby("product_id").transform("mean"),
            product_labels,
        ),
        "row_prices": (prices_pdf[["price_p05", "price_p95"]], row_labels),
    }
    actual = to_sorted_pandas(
        segments.cluster_density(spark, small_dir), "cluster_id", "x_bin", "y_bin"
    )
    for name, (points, labels) in views.items():
        bins = np.floor(
            (points - points.min()) / (points.max() - points.min()) * 100
        ).clip(0, 99)
        cells = points.join(prices_pdf.product_id).groupby(
            [labels, *(bins[axis] for axis in bins)]
        )
        counts = cells.product_id.agg(["size", "nunique"])
        means = cells[list(points)].mean()
        expected = np.column_stack([counts.reset_index(), means])
        np.testing.assert_allclose(
            actual[actual.view_name == name].iloc[:, 1:], expected, atol=1e-9
        )


def test_product_clusters_are_weighted_by_row_count(spark, small_dir):
    prices_pdf = read_cte(
        small_dir, "ordered", "product_id, price_p05, price_p95, price_p95 - price_p05"
    )
    stats_pdf = (
        prices_pdf.groupby("product_id")
        .agg(["mean", "std"])
        .fillna(0)
        .loc[prices_pdf.product_id]
    )
    points = ((stats_pdf - stats_pdf.mean()) / stats_pdf.std(ddof=0)).to_numpy()
    actual = to_sorted_pandas(segments.product_clusters(spark, small_dir), "product_id")
    labels = actual.set_index("product_id").cluster_id[prices_pdf.product_id].to_numpy()

    assert actual.n_rows.tolist() == prices_pdf.groupby("product_id").size().tolist()
    assert_converged_clusters(points, labels)
    np.testing.assert_allclose(
        actual.silhouette, reference_silhouettes(points, labels).mean()
    )


def test_silhouette_of_weighted_points_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "POINTS_PER_BLOCK", 10)
    rng = np.random.default_rng(2)
    # Three overlapping groups, a singleton, and two groups with identical coordinates.
    groups = np.r_[rng.integers(0, 3, 60), 3, 4, 5]
    points = np.r_[
        rng.normal(size=(60, 2)) + groups[:60, None], [[9.0, 0.0]], [[7.3, 7.1]] * 2
    ]
    weights = np.r_[rng.integers(1, 4, 60), 1, 2, 3]

    df = create_points_df(spark, points, groups, weights)
    actual = to_sorted_pandas(
        silhouette.exact_silhouettes(df, ["x", "y"], "line_no", "g", "w"), "g"
    )
    row_groups = groups.repeat(weights)
    expected = reference_silhouettes(points.repeat(weights, axis=0), row_groups)
    assert actual.n_rows.tolist() == np.bincount(row_groups).tolist()
    np.testing.assert_allclose(
        actual.silhouette, np.bincount(row_groups, expected) / actual.n_rows
    )

    single_group_df = silhouette.exact_silhouettes(
        df.where("g = 5"), ["x", "y"], "line_no", "g", "w"
    )
    assert single_group_df.collect() == [(5, 3, None)]


def test_estimated_silhouette_is_within_tolerance_at_default_sample_size(spark):
    rng = np.random.default_rng(3)
    groups = rng.choice(3, 70_000, p=[0.7, 0.29, 0.01])
    points = rng.standard_t(3, (70_000, 2)) + 2 * groups[:, None]
    df = create_points_df(
        spark, points, groups, np.r_[50_000, rng.integers(1, 10, 69_999)]
    )
    exact, estimate = (
        to_sorted_pandas(silhouette_fn(df, ["x", "y"], "line_no", "g", "w"), "g")
        for silhouette_fn in (
            silhouette.exact_silhouettes,
            silhouette.estimated_silhouettes,
        )
    )
    assert estimate.n_rows.equals(exact.n_rows)
    assert 0 < (estimate.silhouette - exact.silhouette).abs().max() < 0.02


def test_estimated_silhouette_is_exact_for_small_groups(spark, awkward_dir):
    expected = run_sql(awkward_dir, segments_sql.GROUP_SILHOUETTE)
    assert_same_rows(segments.approx_group_silhouette(spark, awkward_dir), expected)
