"""The 23 features of the band models, for priced history and for rows whose prices are unknown.

Training and scoring use the same feature names but different formulas. In training, the relative
range and the anomaly flag use the row's own prices, and the category width includes later rows. In
scoring, fitted lookups and constants replace all price-dependent features. As a result,
transforming the history with the fitted model does not reproduce the training table.
"""

from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.functions.calendar import calendar_parts, cyclic_encode
from bandcast.functions.numeric import indicator, double_literal
from bandcast.ml.isolation import CONTAMINATION, SCORE, IsolationForest
from bandcast.operators import series
from bandcast.operators.encoding import code_column, encode_categories, fit_vocabulary
from bandcast.operators.joins import lookup_join
from bandcast.operators.last_prices import LastPriceModel, get_latest_observations
from bandcast.operators.quantiles import GroupSizes, Quantile, exact_quantiles
from bandcast.operators.widths import CATEGORY_WIDTH
from bandcast.schema import (
    COVARIATES,
    CUTOFF,
    DATE_COL,
    FINEST_CATEGORY,
    LAST_PRICES,
    HIERARCHY_LEVELS,
    LINE_NO,
    PRICES,
    PRODUCT_ID,
    STORE_COUNT,
    TEMPERATURE,
)
from bandcast.session import run_concurrently, create_small_df
from bandcast.sources.workspace import materialize, staged, store

SEED = 322

LAGS = ("price_p05_lag1", "price_p95_lag1")
TRAILING_MEANS = ("price_p05_7d", "price_p95_7d")
RELATIVE_RANGE = "rel_price_range"
CYCLIC_FEATURES = ("dow_sin", "dow_cos", "month_sin", "month_cos")
ROW_FLAGS = ("is_anomaly", "is_rare_product")
MODEL_INPUTS = (
    *LAGS,
    *TRAILING_MEANS,
    CATEGORY_WIDTH,
    RELATIVE_RANGE,
    *COVARIATES,
    *CYCLIC_FEATURES,
    *ROW_FLAGS,
    *map(code_column, HIERARCHY_LEVELS),
)


def build_training_forest(seed: int = SEED) -> IsolationForest:
    """Build the isolation forest estimator for the ``is_anomaly`` feature."""
    band = Band.of()
    covariates = {name: F.col(name) for name in (STORE_COUNT, TEMPERATURE)}
    return IsolationForest({**band.named(), "width": band.width, **covariates}, seed)


class FeatureBuilder(Estimator):
    """Fits the lookup tables needed for scoring and builds the training table.

    Band widths are fitted on the rows before ``width_cutoff``, so that they match the widths used
    to select the calibration; ``None`` fits them on all rows.
    """

    def __init__(self, width_cutoff: date | None = CUTOFF, seed: int = SEED):
        super().__init__()
        self.width_cutoff, self.seed = width_cutoff, seed

    def _fit(self, dataset: DataFrame) -> "FeatureModel":
        usable_df = series.filter_usable_rows(
            dataset.select(LINE_NO, PRODUCT_ID, DATE_COL, *PRICES, *HIERARCHY_LEVELS)
        )
        with staged(usable_df) as staged_df:
            group_sizes = GroupSizes.of(staged_df, [FINEST_CATEGORY])
            return self._fit_lookups(staged_df, group_sizes, is_usable=F.lit(True))[0]

    def training_table(self, history: DataFrame) -> tuple[DataFrame, "FeatureModel"]:
        """Return the features and labels of every row with both lags, and the fitted model."""
        band, has_lags = Band.of(), Band.of(LAGS).complete
        history = history.select(
            LINE_NO, PRODUCT_ID, DATE_COL, *PRICES, *COVARIATES, *HIERARCHY_LEVELS
        )
        group_sizes = GroupSizes.of(history, [FINEST_CATEGORY])
        scored_df = self._score_series(history, group_sizes.n_rows)
        # Flags and widths are computed over all rows, before those without lags are dropped.
        anomaly_quantile = Quantile(F.col(SCORE), 1 - CONTAMINATION)
        model, widths_df, global_stats = self._fit_lookups(
            scored_df, group_sizes, has_lags, anomaly_cut=anomaly_quantile
        )
        is_anomaly = indicator(
            F.col(SCORE) > double_literal(global_stats["anomaly_cut"])
        )
        labelled_df = scored_df.filter(has_lags)
        features_df = lookup_join(
            labelled_df, widths_df, [FINEST_CATEGORY], group_sizes.n_groups
        ).withColumns(
            {
                RELATIVE_RANGE: band.relative(band.width),
                "is_anomaly": is_anomaly,
                **cyclic_date_features(),
            }
        )
        encoded_df = encode_categories(features_df, model.vocabulary)
        return (
            encoded_df.select(LINE_NO, PRODUCT_ID, DATE_COL, *PRICES, *MODEL_INPUTS),
            model,
        )

    def _score_series(self, history: DataFrame, n_rows: int) -> DataFrame:
        """Add all window features and the anomaly score using a single shuffle."""
        forest, windowed_df = run_concurrently(
            history.sparkSession,
            lambda: build_training_forest(self.seed).fit_counted(history, n_rows),
            lambda: series.with_series_windows(
                history,
                lambda w: series.lag_columns(w)
                | series.trailing_mean_columns(w)
                | series.rare_flag(w),
                reach=max(series.TRAILING_ROWS, series.RARE_PRODUCT_MAX_ROWS),
                n_rows=n_rows,
            ),
        )
        return materialize(forest.transform(windowed_df))

    def _fit_lookups(
        self,
        df: DataFrame,
        group_sizes: GroupSizes,
        is_usable: Column,
        **extra_quantiles: Quantile,
    ) -> tuple["FeatureModel", DataFrame, Row]:
        """Fit the lookups on a materialized table's usable rows, sharing scans across quantiles.

        Returns the model, the category widths over all rows, and a row with ``extra_quantiles``.
        """
        usable_df = df.filter(is_usable)
        width = Band.of().width
        is_early = (
            is_usable & (F.col(DATE_COL) < self.width_cutoff)
            if self.width_cutoff
            else is_usable
        )
        early_width = {"early_width": Quantile(F.when(is_early, width))}
        price_medians = (Quantile(F.when(is_usable, F.col(price))) for price in PRICES)
        global_quantiles = (
            dict(zip(LAST_PRICES, price_medians)) | early_width | extra_quantiles
        )

        def compute_category_widths() -> DataFrame:
            quantiles = {CATEGORY_WIDTH: Quantile(width), **early_width}
            extra_aggs = [F.bool_or(is_early).alias("seen_early")]
            return materialize(
                exact_quantiles(
                    df, quantiles, [FINEST_CATEGORY], extra_aggs, group_sizes.largest
                )
            )

        latest_df, vocabulary, widths_df, global_stats = run_concurrently(
            df.sparkSession,
            lambda: materialize(get_latest_observations(usable_df)),
            lambda: materialize(fit_vocabulary(usable_df)),
            compute_category_widths,
            lambda: exact_quantiles(
                df, global_quantiles, largest_group=group_sizes.n_rows
            ).first(),
        )
        early_widths_df = widths_df.filter("seen_early").select(
            FINEST_CATEGORY, "early_width"
        )
        model = FeatureModel(
            LastPriceModel(
                latest_df, {name: global_stats[name] for name in LAST_PRICES}
            ),
            vocabulary,
            early_widths_df.toDF(FINEST_CATEGORY, CATEGORY_WIDTH),
            global_stats["early_width"],
        )
        return model, widths_df.select(FINEST_CATEGORY, CATEGORY_WIDTH), global_stats


class FeatureModel(Model):
    """Adds the model features to rows without reading their prices."""

    def __init__(
        self,
        last_prices: LastPriceModel,
        vocabulary: DataFrame,
        widths: DataFrame,
        median_width: float | None,
    ):
        super().__init__()
        self.last_prices = last_prices
        self.vocabulary = vocabulary
        self.widths = widths
        self.median_width = median_width

    def _transform(self, dataset: DataFrame) -> DataFrame:
        last_band = Band.of(LAST_PRICES)
        median_width = double_literal(self.median_width)
        df = lookup_join(
            self.last_prices.transform(dataset), self.widths, [FINEST_CATEGORY]
        )
        imputed_features = {
            **last_band.named(LAGS),
            **last_band.named(TRAILING_MEANS),
            CATEGORY_WIDTH: F.coalesce(CATEGORY_WIDTH, median_width),
            RELATIVE_RANGE: last_band.relative(median_width),
            **dict.fromkeys(ROW_FLAGS, F.lit(0)),
        }
        return encode_categories(
            df.withColumns(imputed_features | cyclic_date_features()), self.vocabulary
        )

    def save(self, path: str) -> None:
        """Write each lookup as a table under ``path``."""
        spark = self.widths.sparkSession
        median_df = create_small_df(
            spark, [(self.median_width,)], "median_width double"
        )
        run_concurrently(
            spark,
            lambda: self.last_prices.save(path),
            lambda: store(self.vocabulary, f"{path}/vocabulary"),
            lambda: store(self.widths, f"{path}/category_widths"),
            lambda: store(median_df, f"{path}/median_width"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        return cls(
            LastPriceModel.load(spark, path),
            spark.read.parquet(f"{path}/vocabulary"),
            spark.read.parquet(f"{path}/category_widths"),
            spark.read.parquet(f"{path}/median_width").first()[0],
        )


def cyclic_date_features() -> dict[str, Column]:
    """Encode weekday and month cyclically, using the date instead of the source calendar columns."""
    parts = calendar_parts(F.col(DATE_COL))
    return cyclic_encode({name: parts[name] for name in ("dow", "month")})
