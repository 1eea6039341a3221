"""Connected components using alternating small-star and large-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a long chain converges in a logarithmic number of iterations. Minima are
pre-aggregated, so no single task collects all the edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandcast.operators.joins import lookup_join
from bandcast.sources.workspace import create_scratch_dir, store


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce (node, parent) edges with ``parent < node`` to one edge from each node to its root.

    The root is the smallest node in its component and has no output row.
    """
    previous_dir = None
    while True:
        scratch_dir = create_scratch_dir(edges_df.sparkSession)
        edges_df = store(edges_df.distinct(), scratch_dir.path)
        if previous_dir:
            previous_dir.remove()
        n_edges, converged = _check_convergence(edges_df)
        if converged:
            return edges_df
        previous_dir = scratch_dir
        edges_df = _large_star(_small_star(edges_df, n_edges), n_edges)


def _check_convergence(edges_df: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every node is a root or a leaf with a single parent."""
    endpoints_df = edges_df.select(
        F.explode(F.create_map("node", F.lit(1), "parent", F.lit(0)))
    )
    degrees_df = endpoints_df.groupBy("key").agg(
        F.sum("value").alias("parents"), F.count("*").alias("links")
    )
    is_unconverged = (F.col("parents") > 0) & (F.col("links") > 1)
    n_edges, n_unconverged = degrees_df.agg(
        F.sum("parents"), F.count_if(is_unconverged)
    ).first()
    return n_edges or 0, n_unconverged == 0


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    joined_df = lookup_join(edges_df, _min_parents(edges_df), ["node"], n_edges)
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(child.alias("node"), F.col("lowest").alias("parent"))


def _large_star(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Connect the children of each node to its smallest parent, if it has one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges_df, grandparents_df, ["parent"], n_edges)
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))
