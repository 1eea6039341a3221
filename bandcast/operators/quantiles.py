"""Exact interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. Clamping the values to
a bracket around a quantile preserves that quantile while reducing cardinality. Large groups are
therefore bracketed first, by counting their values rounded to a few significant bits and keeping
the bucket that contains the quantile. One pass is usually enough, and at most five are needed.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandcast.operators.joins import lookup_join
from bandcast.sources.workspace import materialize

MAX_COLLECTED_VALUES = 300_000

# Significant bits used for bucketing in each pass. A double has 53.
_BITS_PER_PASS = (9, 19, 29, 39, 49)


class Quantile(NamedTuple):
    """The ``level`` quantile of the non-null values of an expression, which must be finite."""

    value: Column
    level: float = 0.5


class GroupSizes(NamedTuple):
    """A table's row count, group count and largest group size. Null keys do not form a group."""

    n_rows: int
    n_groups: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str]) -> "GroupSizes":
        group_size = F.when(reduce(and_, map(F.isnotnull, by)), F.col("count"))
        stats = (
            df.groupBy(*by)
            .count()
            .agg(F.sum("count"), F.count(group_size), F.max(group_size))
            .first()
        )
        return cls(*(value or 0 for value in stats))


def exact_quantiles(
    df: DataFrame,
    quantiles: Mapping[str, Quantile],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Return one row per group, with the aggregates in ``also`` and one column per quantile.

    Rows with a null group key are dropped. The input is scanned several times, so it should be
    a materialized table or cheap to derive from one. Pass the size of the largest group as
    ``largest_group`` to skip counting it.
    """
    if by:
        df = df.dropna(subset=list(by))
    values, levels = zip(*quantiles.values())
    bracketed_df, clamped = df, values

    n_candidates = _max_group_size(df, by) if largest_group is None else largest_group
    for bits in _BITS_PER_PASS:
        if n_candidates <= MAX_COLLECTED_VALUES:
            break
        bracketed_df, n_candidates = _join_brackets(
            df, _compute_brackets(bracketed_df, clamped, levels, by, bits), by
        )
        clamped = [
            _clamp(value, F.col("_brackets")[i]) for i, value in enumerate(values)
        ]

    quantile_aggs = map(F.percentile, clamped, levels)
    return bracketed_df.groupBy(*by).agg(
        *also, *(q.alias(name) for name, q in zip(quantiles, quantile_aggs))
    )


def exact_medians(
    df: DataFrame, values: Mapping[str, Column]
) -> dict[str, float | None]:
    """Return the global median of each expression, or ``None`` if it has no non-null values."""
    quantiles = {name: Quantile(value) for name, value in values.items()}
    return exact_quantiles(df, quantiles).first().asDict()


def _max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    n_rows = df.count()
    if not by or n_rows <= MAX_COLLECTED_VALUES:
        return n_rows
    return GroupSizes.of(df, by).largest


def _compute_brackets(
    df: DataFrame,
    values: Sequence[Column],
    levels: Sequence[float],
    by: Sequence[str],
    bits: int,
) -> DataFrame:
    """Compute each group's quantile brackets and the maximum number of candidate rows in any."""
    buckets_df = (
        df.select(*by, F.posexplode(F.array(*values).cast("array<double>")))
        .filter(F.col("col").isNotNull())
        .groupBy(*by, "pos", leading_bits(F.col("col"), bits))
        .agg(
            F.count("*").alias("n"),
            F.min("col").alias("least"),
            F.max("col").alias("most"),
        )
    )
    n = F.col("n")
    bucket_min = F.col("least")
    bucket_max = F.col("most")
    # The window runs over buckets: at most a million, and usually a few hundred.
    window = Window.partitionBy(*by, "pos")
    target_rank = (F.sum(n).over(window) - 1) * F.lit(list(levels))[F.col("pos")]
    rank_in_bucket = F.col("place")
    contains_quantile = rank_in_bucket.between(0, n - 1)
    return (
        buckets_df.withColumn(
            "place", target_rank - (F.sum(n).over(window.orderBy(bucket_min)) - n)
        )
        .filter((rank_in_bucket > -1) & (rank_in_bucket < n))
        .groupBy(*by, "pos")
        # A quantile between two buckets is bounded by the lower one's max and the upper one's min.
        .agg(
            F.min(
                F.when(rank_in_bucket > n - 1, bucket_max).otherwise(bucket_min)
            ).alias("low"),
            F.max(F.when(rank_in_bucket < 0, bucket_min).otherwise(bucket_max)).alias(
                "high"
            ),
            F.max(
                F.when(contains_quantile & (bucket_min < bucket_max), n).otherwise(0)
            ).alias("undecided"),
        )
        .groupBy(*by)
        .agg(
            F.array(
                *(_bracket_at_position(position) for position in range(len(values)))
            ).alias("_brackets"),
            F.max("undecided").alias("undecided"),
        )
    )


def _bracket_at_position(position: int) -> Column:
    return F.expr(f"max(array(low, high)) FILTER (WHERE pos = {position})")


def _join_brackets(
    df: DataFrame, brackets_df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows with their group's ``_brackets``, and the largest candidate count of any bracket."""
    if by:
        brackets_df = materialize(brackets_df)
        n_groups, n_candidates = brackets_df.agg(
            F.count("*"), F.max("undecided")
        ).first()
        return (
            lookup_join(df, brackets_df.drop("undecided"), by, n_groups),
            n_candidates or 0,
        )
    brackets, n_candidates = brackets_df.first()
    brackets_literal = F.lit([bracket or [-math.inf, math.inf] for bracket in brackets])
    return df.withColumn("_brackets", brackets_literal), n_candidates or 0


def _clamp(value: Column, bracket: Column) -> Column:
    return F.when(value.isNotNull(), F.greatest(bracket[0], F.least(value, bracket[1])))


def leading_bits(value: Column, bits: int) -> Column:
    """Return an order-preserving key from a value's most significant bits (Veltkamp splitting)."""
    scaled = value * 2.0**-53
    split_product = scaled * (2.0 ** (53 - bits) + 1)
    return split_product - (split_product - scaled)
