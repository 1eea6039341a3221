"""Rolling-origin backtest of the last-price baseline, sharing history scans across cutoffs."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.functions.numeric import double_literal
from bandcast.operators.cleaning import split_at_cutoff
from bandcast.operators.joins import lookup_join, join_group_totals
from bandcast.operators.last_prices import get_latest_observations
from bandcast.operators.quantiles import exact_medians
from bandcast.operators.series import filter_usable_rows
from bandcast.schema import DATE_COL, LAST_PRICES, LINE_NO, PRICES, PRODUCT_ID
from bandcast.session import run_concurrently, create_small_df
from bandcast.sources.workspace import materialize

_ORIGIN = "origin"


@dataclass(frozen=True)
class Origins:
    """Evenly spaced cutoffs. Each test period ends at the next cutoff, so periods never overlap."""

    first: date
    count: int
    horizon_days: int

    @classmethod
    def around(
        cls, cutoff: date, n_per_side: int = 4, horizon_days: int = 14
    ) -> "Origins":
        return cls(
            cutoff - timedelta(n_per_side * horizon_days),
            2 * n_per_side + 1,
            horizon_days,
        )

    def cutoff(self, origin: int) -> date:
        return self.first + timedelta(origin * self.horizon_days)

    def of_day(self, date_col: str) -> Column:
        """Return the index of the last cutoff on or before the date; negative before the first."""
        return F.floor(
            F.datediff(date_col, F.lit(self.first)) / self.horizon_days
        ).cast("int")


def backtest_origins(history_df: DataFrame, origins: Origins) -> DataFrame:
    """Return the test row count, cold-start count and mean IoU of the last bands for each cutoff."""
    spark = history_df.sparkSession
    history_df = history_df.select(LINE_NO, PRODUCT_ID, DATE_COL, *PRICES)
    train_df, _ = split_at_cutoff(history_df, origins.cutoff(origins.count - 1))
    usable_df = materialize(filter_usable_rows(train_df))
    snapshots_df, imputed_prices = run_concurrently(
        spark,
        lambda: materialize(_build_snapshots(usable_df, origins)),
        lambda: _with_median_fallback(usable_df, origins),
    )

    in_test_period = (F.col(DATE_COL) >= origins.first) & (
        F.col(DATE_COL) < origins.cutoff(origins.count)
    )
    test_df = history_df.filter(in_test_period).withColumn(
        _ORIGIN, origins.of_day(DATE_COL)
    )
    scores_df = (
        lookup_join(test_df, snapshots_df, [PRODUCT_ID, _ORIGIN])
        .withColumns(imputed_prices)
        .groupBy(_ORIGIN)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("known")).alias("n_cold"),
            *Band.of().iou_summary(Band.of(LAST_PRICES)),
        )
    )
    cutoffs = [(origin, origins.cutoff(origin)) for origin in range(origins.count)]
    cutoffs_df = create_small_df(spark, cutoffs, f"{_ORIGIN} int, cutoff_dt date")
    return join_group_totals(cutoffs_df, scores_df, [_ORIGIN]).drop(_ORIGIN)


def _build_snapshots(usable_df: DataFrame, origins: Origins) -> DataFrame:
    """Return each product's last band before every cutoff, exploding only its last row per horizon."""
    first_use_df = usable_df.withColumn(
        "first_use", F.greatest(origins.of_day(DATE_COL) + 1, F.lit(0))
    )
    candidates_df = (
        get_latest_observations(first_use_df, [PRODUCT_ID, "first_use"])
        .withColumnsRenamed(dict(zip(LAST_PRICES, PRICES)))
        .withColumn(
            _ORIGIN, F.explode(F.sequence("first_use", F.lit(origins.count - 1)))
        )
    )
    snapshots_df = get_latest_observations(candidates_df, [PRODUCT_ID, _ORIGIN])
    return snapshots_df.select(
        PRODUCT_ID, _ORIGIN, *LAST_PRICES, F.lit(True).alias("known")
    )


def _with_median_fallback(usable_df: DataFrame, origins: Origins) -> dict[str, Column]:
    """Build expressions that impute null last prices with the median before the row's cutoff."""
    origin_ids = range(origins.count)
    pre_cutoff_prices = {
        f"{price}_{origin}": F.when(
            F.col(DATE_COL) < origins.cutoff(origin), F.col(price)
        )
        for price in PRICES
        for origin in origin_ids
    }
    medians = exact_medians(usable_df, pre_cutoff_prices)
    median_arrays = [
        F.array(*(double_literal(medians[f"{price}_{i}"]) for i in origin_ids))
        for price in PRICES
    ]
    return {
        name: F.coalesce(name, F.get(medians_by_origin, _ORIGIN))
        for name, medians_by_origin in zip(LAST_PRICES, median_arrays)
    }
