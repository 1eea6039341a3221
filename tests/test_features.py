"""Tests for model features and their lookup tables."""

from datetime import date

import pytest

from bandcast.ml.features import MODEL_INPUTS, FeatureBuilder, FeatureModel
from bandcast.operators.cleaning import normalize_types
from bandcast.operators.quantiles import GroupSizes
from bandcast.plans import features, features_sql, segments
from bandcast.sources.tables import read_history, read_scoring
from tests.compare import assert_same_rows, run_sql, to_sorted_pandas
from tests.tables import make_product_series, write_tables


def test_training_features_and_saved_lookups_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    training_df = features.training_features(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, features_sql.TRAINING_FEATURES_WITHOUT_ANOMALY_FLAG)
    assert_same_rows(training_df.drop("is_anomaly"), expected)

    flags_df = segments.training_anomalies(spark, awkward_dir).join(
        training_df, "line_no", "left_semi"
    )
    assert_same_rows(
        training_df.select("line_no", "is_anomaly"),
        flags_df.select("line_no", "is_anomaly"),
    )

    feature_model = FeatureModel.load(spark, f"{tmp_path}/lookups")
    scoring_df = normalize_types(
        feature_model.transform(read_scoring(spark, awkward_dir))
    )
    assert_same_rows(
        scoring_df.select("line_no", "product_id", "dt", *MODEL_INPUTS),
        run_sql(awkward_dir, features_sql.SCORING_FEATURES),
    )


def test_rolling_mean_uses_row_based_window(spark, tmp_path):
    rows = make_product_series(1, [(price, None) for price in range(1, 10)])
    rows[-1]["dt"] = date(2030, 1, 1)
    lagged = to_sorted_pandas(
        features.lag_features(spark, write_tables(tmp_path, price_history=rows))
    )
    assert lagged.price_p05_lag1[1:].tolist() == [1, 2, 3, 4, 5, 6, 7, 8]
    assert lagged.price_p05_7d[1:].tolist() == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]
    assert lagged.price_p95_7d.isna().all() and lagged.iloc[0, 3:].isna().all()


@pytest.fixture
def score(spark, tmp_path):
    """Return a function that fits a feature builder and transforms the scoring rows.

    The rows cover categories 1, 2 and 10 (widths 0.1, 0.2 and 0.3) and a single-row product.
    """
    history = [
        *make_product_series(1, [(1.0, 1.1)] * 2, third_category_id=1),
        *make_product_series(2, [(2.0, 2.2)] * 2, third_category_id=2),
        *make_product_series(3, [(3.0, 3.3)] * 2, third_category_id=10),
        *make_product_series(4, [(9.0, 9.9)], third_category_id=7),
        *make_product_series(
            5, [(2.0, 2.9)] * 3, date(2024, 6, 1), third_category_id=1
        ),
    ]
    scoring = [row for row in history[:7] if row["line_no"] % 1_000 == 0]
    data_dir = write_tables(tmp_path, price_history=history, scoring_rows=scoring)
    return lambda builder: to_sorted_pandas(
        builder.fit(read_history(spark, data_dir)).transform(
            read_scoring(spark, data_dir)
        )
    )


def test_uses_fallbacks_for_unseen_categories_and_cold_start_products(score):
    inputs = score(FeatureBuilder())
    assert inputs.third_category_code.tolist() == [0, 2, 1, 0]
    assert inputs.n_unseen.tolist() == [0, 0, 0, 1]
    assert inputs.is_cold_start.tolist() == [False, False, False, True]
    assert inputs.price_p05_lag1.tolist() == [1.0, 2.0, 3.0, 2.0]
    assert inputs.category_median_width.tolist() == pytest.approx([0.1, 0.2, 0.3, 0.2])


def test_widths_can_be_refitted_on_all_rows(score):
    widths = score(FeatureBuilder(width_cutoff=None)).category_median_width
    assert widths.tolist() == pytest.approx([0.9, 0.2, 0.3, 0.3])


def test_group_sizes_count_null_keys_as_rows_but_not_groups(spark):
    df = spark.range(20).selectExpr("CASE WHEN id < 5 THEN id % 2 END AS key")
    assert GroupSizes.of(df, ["key"]) == (20, 2, 3)
    assert GroupSizes.of(df.limit(0), ["key"]) == (0, 0, 0)
