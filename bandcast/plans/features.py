"""Jobs that build features and lookup tables for the price band models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.functions.calendar import calendar_parts, cyclic_encode
from bandcast.ml.features import (
    LAGS,
    MODEL_INPUTS,
    RELATIVE_RANGE,
    TRAILING_MEANS,
    FeatureBuilder,
)
from bandcast.operators import encoding, widths
from bandcast.operators.cleaning import normalize_types, split_at_cutoff
from bandcast.operators.quantiles import Quantile, exact_quantiles
from bandcast.operators.series import filter_usable_rows, with_lag_features
from bandcast.schema import (
    CALENDAR_PERIODS,
    CUTOFF,
    DATE_COL,
    FINEST_CATEGORY,
    HIERARCHY_LEVELS,
    LINE_NO,
    PRICES,
    PRODUCT_ID,
)
from bandcast.session import run_concurrently
from bandcast.sources.tables import read_history, read_scoring
from bandcast.sources.workspace import materialize, resolve_output_dir, store

_KEY_COLUMNS = (LINE_NO, PRODUCT_ID, DATE_COL)


def training_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Build the labelled training table and save the ``lookups`` needed for scoring."""
    train_df, lookups = FeatureBuilder(cutoff).training_table(
        read_history(spark, data_dir)
    )
    lookups.save(f"{resolve_output_dir(spark, output_dir)}/lookups")
    return normalize_types(train_df)


def scoring_features(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build features for the scoring rows from lookups fitted on the history."""
    lookups = FeatureBuilder(cutoff).fit(read_history(spark, data_dir))
    features_df = lookups.transform(read_scoring(spark, data_dir))
    return normalize_types(features_df.select(*_KEY_COLUMNS, *MODEL_INPUTS))


def validation_features(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Build validation features from lookups fitted only on rows before the cutoff."""
    train_df, validation_df = split_at_cutoff(read_history(spark, data_dir), cutoff)
    features_df = FeatureBuilder(cutoff).fit(train_df).transform(validation_df)
    return normalize_types(features_df.select(*_KEY_COLUMNS, *PRICES, *MODEL_INPUTS))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history row's lagged band and the rolling mean of the previous seven bands."""
    return with_lag_features(read_history(spark, data_dir)).select(
        *_KEY_COLUMNS, *LAGS, *TRAILING_MEANS
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts and cyclical encodings, and flag mismatches with the source columns."""
    date_parts = calendar_parts(F.col(DATE_COL))
    fields = {name: date_parts.get(name, F.col(name)) for name in CALENDAR_PERIODS}
    has_mismatch = F.array(*date_parts.values()) != F.array(*date_parts)
    columns = {**fields, **cyclic_encode(fields), "calendar_differs": has_mismatch}
    return (
        read_history(spark, data_dir)
        .withColumns(columns)
        .select(LINE_NO, DATE_COL, *columns)
    )


def band_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observed band's midpoint and width, and its category's median width."""
    band = Band.of()
    return widths.with_category_width(read_history(spark, data_dir)).select(
        LINE_NO,
        FINEST_CATEGORY,
        band.mid.alias("price_mid"),
        band.width.alias("price_range"),
        band.relative(band.width).alias(RELATIVE_RANGE),
        widths.CATEGORY_WIDTH,
    )


def category_width_table(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the exact median width per leaf category from usable rows before the cutoff."""
    train_df, _ = split_at_cutoff(read_history(spark, data_dir), cutoff)
    usable_df = filter_usable_rows(train_df).select(FINEST_CATEGORY, *PRICES)
    return widths.category_widths(materialize(usable_df))


def approx_category_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median width per leaf category over all rows with prices, in one pass."""
    return widths.sketch_category_widths(read_history(spark, data_dir))


def global_medians(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the exact medians used as cold-start fallbacks, before the cutoff and overall."""
    band = Band.of()
    columns = {
        "median_p05": band.low,
        "median_p95": band.high,
        "median_width": band.width,
    }
    quantiles = {name: Quantile(column) for name, column in columns.items()}
    usable_df = materialize(
        filter_usable_rows(read_history(spark, data_dir)).select(DATE_COL, *PRICES)
    )

    def compute_medians(scope: str, df: DataFrame) -> DataFrame:
        extra_aggs = [F.lit(scope).alias("scope_name"), F.count("*").alias("n_rows")]
        return exact_quantiles(df, quantiles, also=extra_aggs)

    overall_medians, train_medians = run_concurrently(
        spark,
        lambda: compute_medians("all", usable_df),
        lambda: compute_medians("fit", split_at_cutoff(usable_df, cutoff)[0]),
    )
    return overall_medians.union(train_medians)


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit label encodings for the four category levels and write them to ``vocabulary``."""
    vocabulary = encoding.fit_vocabulary(
        filter_usable_rows(read_history(spark, data_dir))
    )
    return store(vocabulary, f"{resolve_output_dir(spark, output_dir)}/vocabulary")


def encode_scoring_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring categories with the history vocabulary and count unseen IDs per row."""
    vocabulary = materialize(
        encoding.fit_vocabulary(filter_usable_rows(read_history(spark, data_dir)))
    )
    encoded_df = encoding.encode_categories(read_scoring(spark, data_dir), vocabulary)
    return encoded_df.select(
        LINE_NO, *map(encoding.code_column, HIERARCHY_LEVELS), "n_unseen"
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary category IDs in the scoring rows, which would default to code 0."""
    usable_df = filter_usable_rows(read_history(spark, data_dir))
    return encoding.find_unseen_ids(read_scoring(spark, data_dir), usable_df)
