"""Jobs for anomaly detection, clustering and silhouette scoring."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandcast.functions.bands import Band
from bandcast.functions.numeric import double_literal, steady_mean
from bandcast.ml import segments
from bandcast.ml.features import build_training_forest
from bandcast.ml.isolation import SCORE, flag_anomalies
from bandcast.ml.silhouette import estimated_silhouettes, exact_silhouettes
from bandcast.operators.cleaning import keep_ordered_bands, clean_history
from bandcast.operators.joins import lookup_join
from bandcast.operators.profiling import density_grids
from bandcast.operators.sampling import filter_and_select
from bandcast.operators.summaries import band_mean_aggs
from bandcast.schema import (
    DATE_COL,
    HIGH,
    HUMIDITY,
    LINE_NO,
    LOW,
    MANAGEMENT_GROUP,
    PRICES,
    PRODUCT_ID,
    STORE_COUNT,
    TEMPERATURE,
    WEATHER,
)
from bandcast.sources.tables import read_history
from bandcast.sources.workspace import materialize, resolve_output_dir, store


def training_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every history row and flag the most anomalous 1% as a feature for the band models."""
    return flag_anomalies(
        read_history(spark, data_dir), build_training_forest(), [LINE_NO, PRODUCT_ID]
    )


def context_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label as -1 the most anomalous 1% of valid rows by weather, store coverage and band width."""
    valid_df = clean_history(read_history(spark, data_dir))
    flagged_df = flag_anomalies(
        valid_df, segments.context_forest(), [LINE_NO, PRODUCT_ID]
    )
    anomaly_label = segments.signed_flag(F.col("is_anomaly")).alias("anomaly")
    return flagged_df.select(LINE_NO, PRODUCT_ID, SCORE, anomaly_label)


def price_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the most anomalous 1% of valid rows by price and covariates, and write ``anomalies``."""
    valid_df = clean_history(read_history(spark, data_dir))
    output_cols = [LINE_NO, PRODUCT_ID, DATE_COL, *segments.ROW_PROFILE]
    flagged_df = flag_anomalies(valid_df, segments.price_forest(), output_cols)
    anomalies_df = filter_and_select(
        flagged_df, F.col("is_anomaly") == 1, [*output_cols, SCORE]
    )
    store(anomalies_df, f"{resolve_output_dir(spark, output_dir)}/anomalies")
    return flagged_df.select(LINE_NO, PRODUCT_ID, *PRICES, SCORE, "is_anomaly")


def anomaly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and anomalies per cell of two density grids."""
    valid_df = clean_history(read_history(spark, data_dir)).select(
        LINE_NO, *PRICES, STORE_COUNT, *WEATHER
    )
    views = {
        "temperature_price": (F.col(TEMPERATURE), F.col(LOW)),
        "bottom_top": (F.col(LOW), F.col(HIGH)),
    }
    anomaly_counts = [
        F.count_if(F.col("anomaly") == -1).alias("n_context_anomalies"),
        F.count_if(F.col("is_anomaly") == 1).alias("n_price_anomalies"),
    ]
    return density_grids(
        segments.with_anomaly_flags(valid_df), views, also=anomaly_counts
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to five clusters by price level and volatility, with the silhouette score."""
    points_df = segments.cluster_products(
        keep_ordered_bands(read_history(spark, data_dir))
    )
    cluster_scores_df = estimated_silhouettes(
        points_df,
        segments.PRODUCT_PROFILE,
        PRODUCT_ID,
        group="cluster_id",
        weight="n_rows",
    )
    weighted_mean = F.sum(F.col("silhouette") * F.col("n_rows")) / F.sum("n_rows")
    silhouette = double_literal(
        cluster_scores_df.agg(F.round(weighted_mean, 12)).first()[0]
    )
    return points_df.select(
        PRODUCT_ID, "n_rows", "cluster_id", silhouette.alias("silhouette")
    )


def row_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid rows to five clusters by prices, store coverage, temperature and humidity."""
    valid_df = clean_history(read_history(spark, data_dir))
    return valid_df.select(
        LINE_NO, PRODUCT_ID, segments.row_cluster(valid_df).alias("product_cluster")
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the product and row clusters by size, mean band and mean covariates."""
    valid_df = clean_history(read_history(spark, data_dir))
    covariate_cols = (STORE_COUNT, TEMPERATURE, HUMIDITY)
    group_cols = ("clustering", "cluster_no")
    return (
        segments.Clusterings.fit(valid_df)
        .label(valid_df)
        .unpivot(
            [PRODUCT_ID, *PRICES, *covariate_cols],
            ["cluster_id", "product_cluster"],
            *group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(PRODUCT_ID).alias("n_products"),
            *band_mean_aggs(Band.of()),
            *(F.avg(name).alias(f"mean_{name}") for name in covariate_cols),
        )
    )


def cluster_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster density grids of the band's lower bound against its upper bound.

    ``product_means`` bins each valid row by its product's mean band, per product cluster.
    ``row_prices`` bins it by its own band, per row cluster.
    """
    valid_df = clean_history(read_history(spark, data_dir))
    clusterings = segments.Clusterings.fit(valid_df)
    means_df = valid_df.groupBy(PRODUCT_ID).agg(
        F.count("*").alias("n_rows"),
        *(steady_mean(F.col(price)).alias(price) for price in PRICES),
    )
    product_points_df = materialize(
        lookup_join(means_df, clusterings.products, [PRODUCT_ID])
    )
    row_points_df = valid_df.withColumns(
        {"n_rows": F.lit(1), "cluster_id": clusterings.of_row}
    )
    return _build_cluster_grid("product_means", product_points_df).union(
        _build_cluster_grid("row_prices", row_points_df)
    )


def group_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each management group's exact silhouette score on product price features.

    The cost is quadratic in the number of products; see ``approx_group_silhouette``.
    """
    return _score_management_groups(read_history(spark, data_dir), exact_silhouettes)


def approx_group_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each management group's silhouette score. Scales to any number of products."""
    return _score_management_groups(
        read_history(spark, data_dir), estimated_silhouettes
    )


def _build_cluster_grid(view_name: str, points_df: DataFrame) -> DataFrame:
    """Return each cluster's non-empty grid cells, weighting the points by ``n_rows``."""
    n_rows = F.col("n_rows")
    aggs = [
        F.count_distinct(PRODUCT_ID).alias("n_products"),
        (F.sum(n_rows * F.col(LOW)) / F.sum(n_rows)).alias("mean_p05"),
        (F.sum(n_rows * F.col(HIGH)) / F.sum(n_rows)).alias("mean_p95"),
    ]
    axes = {view_name: (F.col(LOW), F.col(HIGH))}
    return density_grids(points_df, axes, also=aggs, by=["cluster_id"], weight=n_rows)


def _score_management_groups(
    history: DataFrame, silhouette_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Compute silhouette scores per group. Products in several groups use the lowest group ID."""
    group_id = F.coalesce(F.min(MANAGEMENT_GROUP), F.lit(0)).alias(MANAGEMENT_GROUP)
    points_df = segments.product_points(keep_ordered_bands(history), also=[group_id])
    return silhouette_fn(
        points_df, segments.PRODUCT_PROFILE, PRODUCT_ID, MANAGEMENT_GROUP, "n_rows"
    )
