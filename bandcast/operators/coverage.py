"""History coverage of scoring products. Only rows with a positive lower bound count as history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandcast.operators.cleaning import keep_positive_prices
from bandcast.operators.joins import lookup_join
from bandcast.operators.profiling import describe
from bandcast.schema import PRODUCT_ID, STORE_COUNT
from bandcast.session import run_concurrently
from bandcast.sources.workspace import materialize

IS_NEW = "is_new_product"

# 16,384 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_products(df: DataFrame) -> DataFrame:
    return df.select(PRODUCT_ID).distinct()


def classify_product_membership(history: DataFrame, scoring: DataFrame) -> DataFrame:
    """Label each product as 'both', 'history_only' or 'scoring_only' using a single shuffle."""
    membership = (
        F.when(F.bool_and("scored"), "scoring_only")
        .when(F.bool_or("scored"), "both")
        .otherwise("history_only")
    )
    return (
        _union_history_and_scoring(history, scoring)
        .groupBy(PRODUCT_ID)
        .agg(membership.alias("membership"))
    )


def coverage_counts(history: DataFrame, scoring: DataFrame) -> DataFrame:
    """Return one row of exact product counts. Both percentages are relative to ``n_scoring``."""
    n_common, n_history_only, n_new = (
        F.count_if(F.col("membership") == label)
        for label in ("both", "history_only", "scoring_only")
    )
    return classify_product_membership(history, scoring).agg(
        (n_common + n_history_only).alias("n_history"),
        (n_common + n_new).alias("n_scoring"),
        n_common.alias("n_common"),
        n_history_only.alias("n_history_only"),
        n_new.alias("n_new"),
        F.try_divide(n_common * 100.0, n_common + n_new).alias("common_pct"),
        F.try_divide(n_new * 100.0, n_common + n_new).alias("new_pct"),
    )


def approx_coverage_counts(
    history: DataFrame, scoring: DataFrame, group_col: str
) -> DataFrame:
    """Estimate distinct product counts per group, shuffling HLL sketches instead of product ids."""
    is_scoring = F.col("scored")
    history_sketch, scoring_sketch = (
        F.hll_sketch_agg(F.when(condition, F.col(PRODUCT_ID)), _SKETCH_BITS)
        for condition in (~is_scoring, is_scoring)
    )
    n_history = F.hll_sketch_estimate(history_sketch)
    n_all = F.hll_sketch_estimate(F.hll_union(history_sketch, scoring_sketch))
    return (
        _union_history_and_scoring(history, scoring, group_col)
        .filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            F.count_if(~is_scoring).alias("n_history_rows"),
            F.count_if(is_scoring).alias("n_scoring_rows"),
            n_history.alias("history_products"),
            F.hll_sketch_estimate(scoring_sketch).alias("scoring_products"),
            n_all.alias("all_products"),
            F.greatest(n_all - n_history, F.lit(0)).alias("new_products"),
        )
    )


def flag_new_products(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``is_new_product``, which is true if the row's product is not in the history."""
    known_products_df = materialize(distinct_products(keep_positive_prices(history)))
    joined_df = lookup_join(
        df, known_products_df.withColumn(IS_NEW, F.lit(False)), [PRODUCT_ID]
    )
    return joined_df.withColumn(IS_NEW, F.col(IS_NEW).isNull())


def describe_cohorts(history: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compute store count statistics for the history and for the scoring rows of new products."""

    def describe_cohort(name: str, df: DataFrame) -> DataFrame:
        return describe(df, F.col(STORE_COUNT), "stores").select(
            F.lit(name).alias("cohort"), "*"
        )

    history_stats_df, new_stats_df = run_concurrently(
        history.sparkSession,
        lambda: describe_cohort("history", keep_positive_prices(history)),
        lambda: describe_cohort(
            "new", flag_new_products(scoring, history).filter(IS_NEW)
        ),
    )
    return history_stats_df.union(new_stats_df)


def _union_history_and_scoring(
    history: DataFrame, scoring: DataFrame, *keep_cols: str
) -> DataFrame:
    valid_history_df = keep_positive_prices(history).select(
        PRODUCT_ID, *keep_cols, F.lit(False).alias("scored")
    )
    return valid_history_df.union(scoring.select(PRODUCT_ID, *keep_cols, F.lit(True)))
