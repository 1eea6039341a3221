"""The Euclidean silhouette score (Rousseeuw, 1987) of weighted points.

A point's silhouette needs its mean distance to every group, so the exact value takes quadratic
work. Points are hash-partitioned into large blocks, and each unordered pair of blocks is processed
by one task, which sums the distances per point and group for both blocks at once. Pairs of points
are never emitted or shuffled. The estimate does the same on a weighted sample whose size is derived
from a tolerance, so its cost stops growing with the number of points.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandcast.functions.numeric import uniform_hash
from bandcast.ml.batches import as_list_array, as_matrix, assemble_vector
from bandcast.operators.joins import lookup_join
from bandcast.sources.workspace import materialize, staged

POINTS_PER_BLOCK = 32_768
# Standard errors of the mean that the tolerance spans, and the assumed silhouette standard deviation.
_STANDARD_ERRORS, _SPREAD = 5, 0.5
_PAIRS_PER_STEP = 1 << 17
_MAX_TASKS = 100_000

_DISTANCE_SUMS_SCHEMA = (
    "key long, own long, weight double, "
    "other array<long>, distance array<double>, size array<double>"
)


def exact_silhouettes(
    points: DataFrame, names: Sequence[str], key: str, group: str, weight: str
) -> DataFrame:
    """Compute each group's total weight (``n_rows``) and weighted mean ``silhouette``.

    A point of weight n represents n identical rows. The silhouette is null with only one group.
    """
    points = _to_canonical_schema(points, names, key, group, weight)
    return _summarize_by_group(points, _point_silhouettes(points), group)


def estimated_silhouettes(
    points: DataFrame,
    names: Sequence[str],
    key: str,
    group: str,
    weight: str,
    tolerance: float = 0.02,
    seed: int = 42,
) -> DataFrame:
    """Approximate ``exact_silhouettes`` to within ``tolerance`` by importance sampling each group.

    Points with high weights or far from the origin dominate mean distances, so they are more likely
    to be sampled. Inverse probability weighting keeps all sums unbiased.
    """
    points = _to_canonical_schema(points, names, key, group, weight)
    sample_size = (_STANDARD_ERRORS * _SPREAD / tolerance) ** 2
    norm_factor = 1 + F.sqrt(sum(F.col("point")[i] ** 2 for i in range(len(names))))
    importance = F.col("weight") * norm_factor
    sample_share = F.greatest(importance / F.col("total"), 1 / F.col("n_points"))
    inclusion_prob = F.least(sample_size * sample_share, F.lit(1.0))
    group_aggs = [F.sum(importance).alias("total"), F.count("*").alias("n_points")]
    with staged(points.groupBy("own").agg(*group_aggs)) as totals_df:
        sample_df = materialize(
            lookup_join(points, totals_df, ["own"])
            .filter(uniform_hash(seed, "key") < inclusion_prob)
            .select(
                "key",
                "own",
                (F.col("weight") / inclusion_prob).alias("weight"),
                "point",
            )
        )
    return _summarize_by_group(points, _point_silhouettes(sample_df), group)


def _to_canonical_schema(
    points: DataFrame, names: Sequence[str], key: str, group: str, weight: str
) -> DataFrame:
    return points.select(
        F.col(key).cast("long").alias("key"),
        F.col(group).cast("long").alias("own"),
        F.col(weight).cast("double").alias("weight"),
        assemble_vector(names).alias("point"),
    )


def _point_silhouettes(points: DataFrame) -> DataFrame:
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(points.count() / POINTS_PER_BLOCK), math.isqrt(2 * parallelism)
    )
    block, partner = F.col("block"), F.col("partner")
    low = F.least(block, partner)
    high = F.greatest(block, partner)
    sums_df = (
        points.withColumn("block", F.pmod(F.hash("key"), F.lit(n_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
        .repartitionById(min(math.comb(n_blocks + 1, 2), _MAX_TASKS), "tile")
        .groupBy("tile")
        .applyInArrow(_distance_sums, _DISTANCE_SUMS_SCHEMA)
        # Repartition before exploding by group, so only one row per point and tile is shuffled.
        .repartition("key")
        .select(
            "key", "own", "weight", F.inline(F.arrays_zip("other", "distance", "size"))
        )
        .groupBy("key", "own", "weight", "other")
        .agg(F.sum("distance").alias("distance"), F.sum("size").alias("size"))
    )
    distance = F.col("distance")
    size = F.col("size")
    is_same_group = F.col("own") == F.col("other")
    intra_dist = F.max(F.when(is_same_group, F.try_divide(distance, size - 1)))
    nearest_dist = F.min(F.when(~is_same_group, distance / size))
    silhouette = F.coalesce(
        F.try_divide(nearest_dist - intra_dist, F.greatest(intra_dist, nearest_dist)),
        F.lit(0.0),
    )
    return sums_df.groupBy("key", "own", "weight").agg(
        F.when(nearest_dist.isNotNull(), silhouette).alias("silhouette")
    )


class _Block:
    """The points of one block, sorted by group."""

    def __init__(self, rows: pa.Table, width: int):
        self.rows = rows.sort_by([("own", "ascending"), ("key", "ascending")])
        self.axes = as_matrix(self.rows["point"], width).T.copy()
        self.weights = self.rows["weight"].to_numpy()
        self.groups, self.starts = np.unique(
            self.rows["own"].to_numpy(), return_index=True
        )

    def report(self, distance_sums: np.ndarray, other: "_Block") -> pa.Table:
        """Return each point's distance sums to the groups in ``other``, with the group weights."""
        group_weights = np.add.reduceat(other.weights, other.starts)
        table = self.rows.select(["key", "own", "weight"])
        for name, values in {
            "other": other.groups,
            "distance": distance_sums,
            "size": group_weights,
        }.items():
            table = table.append_column(
                name, as_list_array(np.broadcast_to(values, distance_sums.shape))
            )
        return table


def _distance_sums(tile: pa.Table) -> pa.Table:
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    n_features = len(tile["point"][0])
    block_masks = (block <= partner, block >= partner)
    left, right = (_Block(tile.filter(mask), n_features) for mask in block_masks)
    left_sums = np.zeros((len(left.weights), len(right.groups)))
    right_sums = np.zeros((len(left.groups), len(right.weights)))
    batch_size = _PAIRS_PER_STEP // max(len(right.weights), 1) + 1
    for group, (group_start, group_end) in enumerate(
        zip(left.starts, [*left.starts[1:], len(left_sums)])
    ):
        for start in range(group_start, group_end, batch_size):
            batch = slice(start, min(start + batch_size, group_end))
            diffs = (
                left_coords[batch, None] - right_coords
                for left_coords, right_coords in zip(left.axes, right.axes)
            )
            distances = np.sqrt(sum(map(np.square, diffs)))
            left_sums[batch] = np.add.reduceat(
                distances * right.weights, right.starts, axis=1
            )
            right_sums[group] += left.weights[batch] @ distances
    if block[0] == partner[0]:
        return left.report(left_sums, right)
    return pa.concat_tables(
        [left.report(left_sums, right), right.report(right_sums.T, left)]
    )


def _summarize_by_group(
    points: DataFrame, silhouettes: DataFrame, group: str
) -> DataFrame:
    sizes_df = points.groupBy("own").agg(F.sum("weight").cast("long").alias("n_rows"))
    weighted_mean = F.sum(F.col("silhouette") * F.col("weight")) / F.sum("weight")
    means_df = silhouettes.groupBy("own").agg(weighted_mean.alias("silhouette"))
    return sizes_df.join(means_df, "own", "left").withColumnRenamed("own", group)
