"""Label encoding for the category hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandcast.functions.numeric import indicator
from bandcast.operators.joins import lookup_join
from bandcast.operators.ranges import number_rows
from bandcast.schema import HIERARCHY_LEVELS, PRODUCT_ID
from bandcast.sources.workspace import materialize

# Null ids are encoded as a separate category under this placeholder.
MISSING_ID = "nan"
# Up to this many ids, each level is ranked by a window function in a single task.
MAX_WINDOWED_IDS = 100_000


def code_column(level: str) -> str:
    return f"{level.removesuffix('_id')}_code"


def id_to_string(category_id: Column) -> Column:
    return F.coalesce(category_id.cast("string"), F.lit(MISSING_ID))


def stack_levels(
    df: DataFrame, keep_cols: Sequence[str], levels: Sequence[str] = HIERARCHY_LEVELS
) -> DataFrame:
    """Unpivot the level columns into ``level_name`` and ``level_id``, retaining ``keep_cols``."""
    return df.unpivot(list(keep_cols), list(levels), "level_name", "level_id")


def fit_vocabulary(
    df: DataFrame, levels: Sequence[str] = HIERARCHY_LEVELS
) -> DataFrame:
    """Assign zero-based codes to each level's ids in lexicographic order ('10' before '2')."""
    ids_df = materialize(
        _aggregate_by_level_id(
            stack_levels(df, [], levels), F.count("*").alias("n_rows")
        )
    )
    if ids_df.count() <= MAX_WINDOWED_IDS:
        level_window = Window.partitionBy("level_name").orderBy("id_text")
        ranked_df = ids_df.withColumn(
            "category_code", F.row_number().over(level_window) - 1
        )
    else:
        ranked_df = number_rows(
            ids_df, ["id_text"], "category_code", within=["level_name"]
        )
    return ranked_df.select(
        "level_name", "id_text", F.col("category_code").cast("int"), "n_rows"
    )


def encode_categories(
    df: DataFrame, vocabulary: DataFrame, levels: Sequence[str] = HIERARCHY_LEVELS
) -> DataFrame:
    """Add level codes from a materialized vocabulary, and ``n_unseen``. Unseen ids get code 0."""
    code_cols = [code_column(level) for level in levels]
    level_name, id_text, code = map(F.col, ("level_name", "id_text", "category_code"))
    missing_code_aggs = [
        F.max(F.when((level_name == n) & (id_text == MISSING_ID), code)) for n in levels
    ]
    n_entries, *missing_codes = vocabulary.agg(F.count("*"), *missing_code_aggs).first()
    # Join on the ids in their original type to avoid four string casts per row.
    for level, code_col, missing_code in zip(levels, code_cols, missing_codes):
        codes_df = vocabulary.filter(
            (level_name == level) & (id_text != MISSING_ID)
        ).select(
            id_text.try_cast(df.schema[level].dataType).alias(level),
            code.alias(code_col),
        )
        df = lookup_join(df, codes_df, [level], n_entries).withColumn(
            code_col, F.when(F.isnull(level), missing_code).otherwise(F.col(code_col))
        )
    n_unseen = sum(indicator(F.col(code_col).isNull()) for code_col in code_cols)
    filled_codes = {code_col: F.coalesce(code_col, F.lit(0)) for code_col in code_cols}
    return df.withColumns({"n_unseen": n_unseen, **filled_codes})


def find_unseen_ids(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return the category ids absent from ``training_df``, with their row and product counts."""
    id_counts_df = _aggregate_by_level_id(
        stack_levels(df, [PRODUCT_ID]),
        F.count("*").alias("n_rows"),
        F.count_distinct(PRODUCT_ID).alias("n_products"),
    )
    known_ids_df = _aggregate_by_level_id(stack_levels(training_df, []), F.count("*"))
    return id_counts_df.join(known_ids_df, ["level_name", "id_text"], "left_anti")


def _aggregate_by_level_id(stacked_df: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate by level and id, then cast ids to string once per group instead of per row."""
    aggregated_df = stacked_df.groupBy(
        "level_name", F.col("level_id").alias("id_text")
    ).agg(*aggs)
    return aggregated_df.withColumn("id_text", id_to_string(F.col("id_text")))
