"""Tests that job outputs match hand-calculated results on an 11-row price history."""

from datetime import date

import pytest

from bandcast.plans import baseline, coverage, exploration, features, panel, runs
from tests.tables import write_tables

# (line_no, product_id, day in May 2024, price_p05, price_p95, third_category_id). Cutoff: May 9.
HISTORY_ROWS = [
    (10, 1, 6, 1.0, 2.0, 10),
    (11, 1, 7, 2.0, 4.0, 10),
    (12, 1, 8, 1.0, 3.0, 10),
    (13, 1, 9, 2.0, 4.0, 10),
    (20, 2, 7, 3.0, 3.0, 2),
    (21, 2, 8, 3.0, 5.0, 2),
    (22, 2, 9, None, 5.0, 2),
    (30, 3, 9, 2.0, 4.0, None),
    (40, 4, 1, 0.0, 1.0, 2),
    (41, 4, 5, 3.0, 2.0, 2),
    (42, 4, 1, 0.0, 1.0, 2),
]
# (line_no, run_id, pred_p05, pred_p95)
RUN_BAND_ROWS = [
    *[(13, 1, 1.0, 3.0)] * 2,
    (30, 1, 2.0, 4.0),
    (99, 1, -1.0, -0.5),
    (13, 2, 1.2, 1.0),
    (22, 2, None, 1.0),
]
SCORED_PRODUCTS = [1, 4, 9, 9]


def may_date(day):
    return date(2024, 5, day)


# Maps each job to a SQL predicate that filters its output, followed by the expected rows.
EXAMPLES = {
    features.lag_features: (
        "line_no IN (10, 13, 41, 42)",
        (10, 1, may_date(6), None, None, None, None),
        (13, 1, may_date(9), 1, 3, 4 / 3, 3),
        (41, 4, may_date(5), 0, 1, 0, 1),
        (42, 4, may_date(1), 0, 1, 0, 1),
    ),
    features.band_geometry: (
        "line_no IN (10, 22, 30, 41)",
        (10, 10, 1.5, 1, 2 / 3, 2),
        (22, 2, None, None, None, 1),
        (30, None, 3, 2, 2 / 3, None),
        (41, 2, 2.5, -1, -0.4, 1),
    ),
    features.category_vocabulary: (
        "level_name = 'third_category_id'",
        ("third_category_id", "10", 0, 3),
        ("third_category_id", "2", 1, 4),
    ),
    # Product 3 is new and gets the median band (2, 3); product 1 carries (1, 3) forward.
    baseline.last_price_backtest: (
        "true",
        ("cold", 1, 1, 1 / 2),
        ("known", 2, 1, 1 / 3),
    ),
    coverage.coverage_report: ("true", (4, 3, 2, 2, 1, 200 / 3, 100 / 3)),
    exploration.daily_means: (
        "day(dt) IN (1, 7, 9)",
        (may_date(7), 2, 2.5, 3.5, 1),
        (may_date(9), 2, 2, 4, 2),
    ),
    exploration.interval_quality: ("true", (11, 2, 0, 1, 100 / 11)),
    exploration.price_histograms: (
        "measure_name = 'price_width' AND n_rows > 0",
        ("price_width", 0, 0, 0.04, 1),
        ("price_width", 25, 1, 1.04, 3),
        ("price_width", 49, 1.96, 2, 5),
    ),
    exploration.product_stats: (
        "product_id IN (2, 3)",
        (2, 2, 3, 0, 3, 3, 4, 2**0.5, 3, 5, 1, 2**0.5, 0, 2),
        (3, 1, 2, None, 2, 2, 4, None, 4, 4, 2, None, 2, 2),
    ),
    panel.panel_key_audit: (
        "product_id >= 3",
        (3, 1, 0, 1, 0, 0, 0, 0, 0, 0),
        (4, 3, 0, 2, 1, 0, 3, 3, 1, 1),
    ),
    panel.clean_price_bands: (
        "line_no IN (20, 22, 40, 41)",
        (20, 2, may_date(7), 3, 3, "ok"),
        (22, 2, may_date(9), None, 5, "missing"),
        (40, 4, may_date(1), 0, 1, "nonpositive"),
        (41, 4, may_date(5), 3, 2, "crossed"),
    ),
    runs.run_scores: ("true", (1, 3, 1, 2, 1, 2 / 3, 1), (2, 2, 0, 1, 1, 0, 2)),
    runs.repair_bands: (
        "run_id = 2 OR line_no = 99",
        (1, 99, 0.01, 0.02, False),
        (2, 13, 1, 1.01, True),
        (2, 22, None, None, None),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    columns = (
        "line_no",
        "product_id",
        "dt",
        "price_p05",
        "price_p95",
        "third_category_id",
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        price_history=[
            dict(zip(columns, row), dt=may_date(row[2])) for row in HISTORY_ROWS
        ],
        scoring_rows=[
            {"line_no": n, "product_id": p} for n, p in enumerate(SCORED_PRODUCTS)
        ],
        run_bands=[
            dict(zip(("line_no", "run_id", "pred_p05", "pred_p95"), row))
            for row in RUN_BAND_ROWS
        ],
    )


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_results(spark, data_dir, job):
    predicate, *expected = EXAMPLES[job]
    actual = sorted(map(tuple, job(spark, data_dir).filter(predicate).collect()))
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]
