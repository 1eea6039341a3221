"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandcast.operators.ranges import (
    HOT_PIECES_PER_CORE,
    SAMPLES_PER_RANGE,
    sample_fraction,
)
from bandcast.schema import LINE_NO
from bandcast.sources.workspace import materialize

# Lookup tables contain numbers and short IDs, so this many values take tens of megabytes.
MAX_BROADCAST_VALUES = 1_000_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one row per join key.

    Small lookups are broadcast; large ones use a shuffle join with hot keys salted. Choosing a
    strategy requires a count, so pass a materialized table or an upper bound as ``n_lookup_rows``.
    """
    join_keys = list(join_keys)
    if n_lookup_rows is None:
        n_lookup_rows = lookup_df.count()
    if n_lookup_rows * len(lookup_df.columns) <= MAX_BROADCAST_VALUES:
        joined_df = df.join(F.broadcast(lookup_df), join_keys, "left")
    else:
        joined_df = salted_join(df, lookup_df, join_keys)
    return joined_df.select(
        *df.columns, *(name for name in lookup_df.columns if name not in join_keys)
    )


def join_group_totals(
    groups_df: DataFrame, totals_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join totals onto a fixed set of groups, filling counts with 0 for empty groups.

    The totals are grouped by the keys in ``groups_df``, so its size bounds the broadcast.
    """
    count_cols = [name for name, dtype in totals_df.dtypes if dtype == "bigint"]
    return groups_df.join(F.broadcast(totals_df), list(join_keys), "left").fillna(
        0, count_cols
    )


def salted_join(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left-join using a salted shuffle. Each hot key gets salts in proportion to its row count,
    and its lookup row is replicated once per salt.
    """
    # Hash the join keys so that a frequent null key is salted like any other.
    df, lookup_df = (
        side.withColumn("_key", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    hot_keys_df = materialize(
        df.select("_key")
        .sample(sample_fraction(df, HOT_PIECES_PER_CORE), seed=0)
        .groupBy("_key")
        .agg(F.floor(F.count("*") / SAMPLES_PER_RANGE).alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    # Safe to broadcast: a hot key fills at least two ranges, so there are fewer than ``MAX_RANGES``.
    df, lookup_df = (
        side.join(F.broadcast(hot_keys_df), "_key", "left") for side in (df, lookup_df)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    row_id_cols = [LINE_NO] if LINE_NO in df.columns else df.columns
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*row_id_cols), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined_df = salted_df.join(
        replicated_df.drop("_key", "_salts"), [*join_keys, "_salt"], "left"
    )
    return joined_df.drop("_key", "_salts", "_salt")
