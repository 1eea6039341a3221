"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take few random splits to isolate.

Rows are sampled for each tree by a hash of their key, the trees are fitted in parallel tasks, and
rows are scored without a shuffle. Neither storage order nor partitioning affects the result.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bandcast.functions.numeric import (
    finite_or_null,
    indicator,
    double_literal,
    uniform_hash,
)
from bandcast.ml.batches import as_matrix, assemble_vector
from bandcast.ml.ensemble import TreeEnsemble
from bandcast.operators.quantiles import Quantile, exact_quantiles
from bandcast.operators.ranges import spread
from bandcast.operators.sampling import oversampling_fraction
from bandcast.schema import LINE_NO, TREE_NODES_SCHEMA
from bandcast.sources.workspace import materialize

SCORE = "anomaly_score"
CONTAMINATION = 0.01

_PATH_LENGTH = "_path_length"


class IsolationForest(Estimator):
    """Fits an isolation forest on named feature expressions, treating missing values as 0."""

    def __init__(
        self,
        inputs: Mapping[str, Column],
        seed: int,
        n_trees: int = 100,
        sample_size: int = 256,
        key: str = LINE_NO,
    ):
        super().__init__()
        self.inputs = {
            f"_input_{name}": F.coalesce(finite_or_null(expr), F.lit(0.0))
            for name, expr in inputs.items()
        }
        self.seed = seed
        self.n_trees = n_trees
        self.sample_size = sample_size
        self.key = key

    def _fit(self, dataset: DataFrame) -> "IsolationModel":
        return self.fit_counted(dataset, dataset.count())

    def fit_counted(self, dataset: DataFrame, n_rows: int) -> "IsolationModel":
        """Fit the forest using a precomputed row count."""
        sample_size = min(self.sample_size, n_rows)
        feature_names = list(self.inputs)
        seed = self.seed

        def fit_tree(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
            points = candidates.sort_by("ticket")["inputs"][:sample_size]
            return _grow_tree(
                as_matrix(points, len(feature_names)),
                feature_names,
                seed,
                key[0].as_py(),
            )

        n_partitions = min(
            self.n_trees, dataset.sparkSession.sparkContext.defaultParallelism
        )
        samples = (
            self._deal(dataset, n_rows)
            .repartition(n_partitions, "tree_no")
            .groupBy("tree_no")
        )
        forest = TreeEnsemble.from_arrow(
            samples.applyInArrow(fit_tree, TREE_NODES_SCHEMA).toArrow(), feature_names
        )
        return IsolationModel(
            self.inputs, forest, self.n_trees * expected_path_length(sample_size)
        )

    def _deal(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Slightly oversample rows for each tree from a shared pool sized for all trees."""
        pool_size = min(self.n_trees * self.sample_size, n_rows)
        in_pool = uniform_hash(self.seed, self.key) < oversampling_fraction(
            pool_size, n_rows
        )
        return (
            df.where(in_pool)
            .select(
                self.key, assemble_vector(list(self.inputs.values())).alias("inputs")
            )
            .withColumn("tree_no", F.explode(F.sequence(F.lit(1), F.lit(self.n_trees))))
            .withColumn("ticket", uniform_hash(self.seed, "tree_no", self.key))
            .where(F.col("ticket") < oversampling_fraction(self.sample_size, pool_size))
        )


class IsolationModel(Model):
    """Adds ``anomaly_score`` in (0, 1]; shorter path lengths give higher scores."""

    def __init__(
        self, inputs: Mapping[str, Column], forest: TreeEnsemble, expected_length: float
    ):
        super().__init__()
        self.inputs = dict(inputs)
        self.forest = forest
        self.usual_length = expected_length

    def _transform(self, dataset: DataFrame) -> DataFrame:
        path_lengths_df = self.forest.predict(
            dataset.withColumns(self.inputs), {_PATH_LENGTH: _PATH_LENGTH}
        )
        score = F.pow(2.0, -F.col(_PATH_LENGTH) / (self.usual_length or 1.0))
        return path_lengths_df.withColumn(SCORE, score).drop(_PATH_LENGTH, *self.inputs)


def anomaly_flag(
    scored_df: DataFrame, score_col: str = SCORE, contamination: float = CONTAMINATION
) -> Column:
    """Return a 0/1 flag for scores strictly above a materialized table's exact upper quantile."""
    threshold = exact_quantiles(
        scored_df, {"cut": Quantile(F.col(score_col), 1 - contamination)}
    ).first()[0]
    return indicator(F.col(score_col) > double_literal(threshold))


def flag_anomalies(
    df: DataFrame, forest: IsolationForest, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, the anomaly score and an ``is_anomaly`` flag for the top 1% of scores."""
    scored_df = materialize(
        forest.fit(df).transform(spread(df)).select(*keep_cols, SCORE)
    )
    return scored_df.withColumn("is_anomaly", anomaly_flag(scored_df))


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one row out of ``n_rows``."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)


def _grow_tree(
    sample: np.ndarray, feature_names: list[str], seed: int, tree_no: int
) -> pa.Table:
    """Build one tree as a node table; a leaf's value is the path length of rows that reach it."""
    rng = np.random.default_rng([seed, tree_no])
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    id_offset = tree_no << (max_depth + 1)
    nodes, stack = [], [(1, sample)]
    while stack:
        heap_index, points = stack.pop()
        depth = heap_index.bit_length() - 1
        node = {"node_id": id_offset + heap_index, "is_root": depth == 0}
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            node["leaf_value"] = depth + expected_path_length(len(points))
        else:
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = min(
                rng.uniform(low[feature], high[feature]),
                np.nextafter(high[feature], -np.inf),
            )
            goes_left = points[:, feature] <= threshold
            stack += [
                (2 * heap_index, points[goes_left]),
                (2 * heap_index + 1, points[~goes_left]),
            ]
            node |= {
                "feature": feature_names[feature],
                "threshold": threshold,
                "missing_left": False,
            }
            node |= {
                "left_id": id_offset + 2 * heap_index,
                "right_id": id_offset + 2 * heap_index + 1,
            }
        nodes.append(node | {"bound_name": _PATH_LENGTH, "tree_no": tree_no})
    return pa.Table.from_pylist(nodes, to_arrow_schema(TREE_NODES_SCHEMA))
