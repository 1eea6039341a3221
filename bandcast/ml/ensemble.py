"""Additive tree ensembles for Spark, stored as a table with one row per node."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType

from bandcast.functions.numeric import double_literal
from bandcast.ml.batches import as_list_array, as_matrix, assemble_vector
from bandcast.ml.trees import LEAF, Bins, LeafMasks, Trees
from bandcast.schema import TREE_NODES_SCHEMA

# Default size limit for models sent to executors: about 140 MB, or 40,000 trees of 63 leaves.
MAX_MODEL_NODES = 5_000_000
# Leaf masks grow with trees times thresholds, so large models are evaluated in chunks of this size.
_NODES_PER_PART = 32_768


class TreeEnsemble:
    """An additive ensemble in which each tree contributes its leaf value to one named output."""

    def __init__(
        self,
        trees: Trees,
        features: Sequence[str],
        outputs: Sequence[str],
        tree_numbers: Sequence[int],
    ):
        self.trees = trees
        self.features = list(features)
        self.outputs = np.asarray(outputs, str)
        self.numbers = np.asarray(tree_numbers, np.int32)

    @classmethod
    def from_table(
        cls,
        nodes: DataFrame,
        features: Sequence[str] | None = None,
        max_nodes: int = MAX_MODEL_NODES,
    ) -> "TreeEnsemble":
        """Load a stored node table, after checking that it is small enough to send to executors."""
        if (n_nodes := nodes.count()) > max_nodes:
            raise ValueError(f"A model may have {max_nodes} nodes, not {n_nodes}.")
        return cls.from_arrow(nodes.toArrow(), features)

    @classmethod
    def from_arrow(
        cls, nodes: pa.Table, features: Sequence[str] | None = None
    ) -> "TreeEnsemble":
        """Build an ensemble from an Arrow node table, ordering trees by number, then by output.

        Dangling child references and leaves with a null value contribute 0. A node with a null
        threshold routes all non-missing values to its right child.
        """
        table = nodes.sort_by(
            [(key, "ascending") for key in ("tree_no", "bound_name", "node_id")]
        )
        if features is None:
            features = sorted(pc.drop_null(table["feature"]).unique().to_pylist())

        def fill_nulls(column: pa.ChunkedArray, default: float | bool) -> np.ndarray:
            return np.array(column.fill_null(default))

        def find_indices(column_name: str, value_set: pa.Array) -> np.ndarray:
            return fill_nulls(pc.index_in(table[column_name], value_set), LEAF)

        node_ids = table["node_id"].combine_chunks()
        trees = Trees(
            roots=np.flatnonzero(fill_nulls(table["is_root"], False)),
            feature=find_indices("feature", pa.array(features, pa.string())),
            threshold=fill_nulls(table["threshold"], -np.inf),
            missing_left=fill_nulls(table["missing_left"], False),
            children=np.column_stack(
                [find_indices("left_id", node_ids), find_indices("right_id", node_ids)]
            ),
            value=fill_nulls(table["leaf_value"], 0.0),
        )
        dangling_children = np.nonzero(
            (trees.children == LEAF) & (trees.feature != LEAF)[:, None]
        )
        placeholder_leaves = trees.add_leaves(len(dangling_children[0]))
        trees.children[dangling_children] = placeholder_leaves
        referenced_nodes = np.concatenate(
            [trees.roots, trees.children[trees.feature != LEAF].ravel()]
        )
        if len(np.unique(referenced_nodes)) < len(referenced_nodes):
            raise ValueError(
                "The nodes don't form trees: some can be reached in two ways."
            )
        roots = table.take(trees.roots)
        compact_trees, _ = trees.take(slice(None))
        return cls(
            compact_trees,
            features,
            roots["bound_name"].to_pylist(),
            roots["tree_no"].to_numpy(),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the ensemble as a node table that ``from_table`` can load."""
        return spark.createDataFrame(self.to_arrow(), TREE_NODES_SCHEMA)

    def to_arrow(self) -> pa.Table:
        trees = self.trees
        tree_indices, _, _ = trees.layout()
        node_ids = np.arange(len(tree_indices))
        is_leaf = trees.feature == LEAF
        left, right = trees.children.T.astype(np.int64)
        columns = [
            node_ids,
            pa.array(self.outputs, pa.string()).take(tree_indices),
            self.numbers[tree_indices],
            trees.roots[tree_indices] == node_ids,
            pa.array(self.features, pa.string()).take(
                pa.array(trees.feature, mask=is_leaf)
            ),
            *(
                pa.array(v, mask=is_leaf)
                for v in (trees.threshold, trees.missing_left, left, right)
            ),
            pa.array(trees.value, mask=~is_leaf),
        ]
        return pa.table(columns, TREE_NODES_SCHEMA.names).cast(
            to_arrow_schema(TREE_NODES_SCHEMA)
        )

    def split_counts(self) -> dict[str, int]:
        """Return the number of nodes that split on each feature."""
        split_features = self.trees.feature[self.trees.feature != LEAF]
        return dict(
            zip(
                self.features,
                np.bincount(split_features, minlength=len(self.features)).tolist(),
            )
        )

    def predict(self, df: DataFrame, output_columns: Mapping[str, str]) -> DataFrame:
        """Add a prediction column for each output. ``output_columns`` maps outputs to column names."""
        sums = self.sums(df, [self.outputs == output for output in output_columns])
        predictions = {
            name: F.col("_sums")[i] for i, name in enumerate(output_columns.values())
        }
        return df.withColumn("_sums", sums).withColumns(predictions).drop("_sums")

    def sums(self, df: DataFrame, tree_masks: Sequence[np.ndarray]) -> Column:
        """Return an array column with the summed predictions of the trees selected by each mask.

        Features that are absent from ``df`` or non-numeric are treated as missing values.
        """
        chunks = [
            (sum_index, chunk)
            for sum_index, tree_mask in enumerate(tree_masks)
            for chunk in self._parts(np.flatnonzero(tree_mask))
        ]
        n_sums = len(tree_masks)
        n_features = len(self.features)

        @F.arrow_udf("array<double>")
        def sum_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chunk_bins = [Bins.at_thresholds(trees, n_features) for _, trees in chunks]
            chunk_masks = [
                LeafMasks(trees, bins) for (_, trees), bins in zip(chunks, chunk_bins)
            ]
            refined_bins = Bins.refining(chunk_bins, n_features)
            bin_mappings = [bins.containing(refined_bins) for bins in chunk_bins]
            for batch in batches:
                bin_indices = (
                    refined_bins.locate(as_matrix(batch, n_features))
                    + refined_bins.first[:, None]
                )
                sums = np.zeros((len(batch), n_sums))
                for (sum_index, _), bin_mapping, leaf_masks in zip(
                    chunks, bin_mappings, chunk_masks
                ):
                    sums[:, sum_index] += leaf_masks.total(
                        bin_mapping.take(bin_indices)
                    )
                yield as_list_array(sums)

        numeric_columns = {
            f.name for f in df.schema if isinstance(f.dataType, NumericType)
        }
        feature_vector = assemble_vector(
            [
                name if name in numeric_columns else double_literal(None)
                for name in self.features
            ]
        )
        # The UDF is deterministic. The flag only stops Spark from re-evaluating it for a filter.
        return sum_trees.asNondeterministic()(feature_vector)

    def _parts(self, tree_indices: np.ndarray) -> list[Trees]:
        trees, _ = self.trees.take(tree_indices)
        n_chunks = min(len(tree_indices), len(trees.feature) // _NODES_PER_PART + 1)
        return [
            trees.take(slice(start, None, n_chunks))[0] for start in range(n_chunks)
        ]
