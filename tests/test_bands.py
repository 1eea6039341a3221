"""Tests for band arithmetic and calibration against hand-computed values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandcast.functions.bands import Band, pinball_loss
from bandcast.session import create_small_df

BAND_PAIR_SCHEMA = "price_p05 double, price_p95 double, raw_p05 double, raw_p95 double"
RAW_COLUMNS = ("raw_p05", "raw_p95")
GRID_SCHEMA = "mean_iou double, shift_pct int, width_pct int, n_scored long"

prices = st.floats(-5, 50)
ordered_band = st.tuples(prices, prices).map(sorted)


def evaluate(spark, bounds, *columns):
    df = create_small_df(spark, [(*bounds, None, None)[:4]], BAND_PAIR_SCHEMA)
    return tuple(df.select(*columns).first())


@pytest.mark.parametrize(
    "bounds, expected",
    [
        ((1, 3, 2, 4), 0.33333378),
        ((2, 2, 2, 2), 1.0),
        ((1, 2, 2, 3), 1e-6),
        ((1, 2, 3, 4), 0.0),
        ((3, 1, 1, 3), 0.0),
        ((1, 1, 0.995, 1.005), 0.00019996),
        ((1, None, 1, 3), None),
        ((1, 3, None, 3), None),
    ],
)
def test_iou(spark, bounds, expected):
    (iou,) = evaluate(spark, bounds, Band.of().iou(Band.of(RAW_COLUMNS)))
    assert iou == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ((1.2, 1.0), (1.0, 1.01)),
        ((1, 1), (1.0, 1.01)),
        ((-1, -0.5), (0.01, 0.02)),
        ((0.5, 2), (0.5, 2)),
        ((None, 2), (None, None)),
    ],
)
def test_repair(spark, raw, expected):
    repaired = Band.of().repaired()
    assert evaluate(spark, raw, repaired.low, repaired.high) == pytest.approx(expected)


@pytest.mark.parametrize(
    "band, calibration, expected",
    [((1, 2), (2, 80), (1.13, 1.93)), ((0.01, 1.01), (-5, 140), (0.01, 1.1845))],
)
def test_calibration(spark, band, calibration, expected):
    calibrated = Band.of().calibrated(*calibration)
    assert evaluate(spark, band, calibrated.low, calibrated.high) == pytest.approx(
        expected
    )


def test_pinball_loss_weights_errors_by_quantile(spark):
    band = Band.of()
    under_loss = pinball_loss(band.high, band.low, 0.05)
    over_loss = pinball_loss(band.low, band.high, 0.05)
    assert evaluate(spark, (1, 3), under_loss, over_loss) == pytest.approx((0.1, 1.9))


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.tuples(ordered_band, ordered_band), min_size=10))
def test_iou_is_symmetric_and_between_zero_and_one(spark, pairs):
    df = create_small_df(spark, [(*a, *b) for a, b in pairs], BAND_PAIR_SCHEMA)
    band_a, band_b = Band.of(), Band.of(RAW_COLUMNS)
    for iou_ab, iou_ba in df.select(band_a.iou(band_b), band_b.iou(band_a)).collect():
        assert iou_ab == iou_ba
        assert 0 <= iou_ab <= 1 + 1e-12


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.tuples(prices, prices), min_size=10))
def test_repair_produces_valid_bands_and_is_idempotent(spark, bands):
    repaired_df = create_small_df(
        spark, bands, "price_p05 double, price_p95 double"
    ).withColumns(Band.of().repaired().named())
    assert all(
        low >= 0.01 and high >= low + 0.01 for low, high in repaired_df.collect()
    )
    assert (
        repaired_df.withColumns(Band.of().repaired().named()).collect()
        == repaired_df.collect()
    )
