"""Cluster documents with similar shingle sets without materializing candidate pairs.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose min-max signatures match in a band share an LSH bucket. Overlapping
   buckets are merged into *neighbourhoods*, so a text is shuffled about once, not once per band.
3. Each neighbourhood is split into slices of bounded size. A task takes a *tile* of one or two
   slices, compares their full shingle sets, and emits at most one edge per document.
4. Every slice is first compared with its neighbourhood's first slice, which connects a large
   cluster of near-duplicates in linear time. Only documents left outside the neighbourhood's
   largest component are then compared with all the others.
5. If many are left, as with pages generated from one template, those with too many exclusive
   shingles to reach the threshold are pruned first. The bound is exact, so no edge is lost.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandcast.llm.arrays import list_array, struct_array, make_text_udf
from bandcast.llm.near_duplicates.components import connected_components
from bandcast.llm.near_duplicates.shingles import (
    ShingleSets,
    band_keys,
    cluster_similar_texts,
)
from bandcast.llm.rows import unnest_columns, nest_columns
from bandcast.ml.batches import as_list_array
from bandcast.operators.joins import lookup_join, salted_join
from bandcast.sources.workspace import materialize, staged

SLICES_PER_TASK = 16
# Up to this many slices of unmatched documents, comparing them is cheaper than pruning them.
OPEN_SLICE_THRESHOLD = 4

Stage = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Clustering settings. Default banding misses about 1 in 2 million pairs at 80% similarity."""

    shingle_words: int = 5
    similarity_percent: int = 80
    n_bands: int = 48
    permutations_per_band: int = 3
    seed: int = 0
    # Approximate slice size in documents or shingles, whichever limit is reached first.
    slice_documents: int = 256
    slice_shingles: int = 1 << 19


def cluster_near_duplicates(
    documents_df: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning (doc_id, n_shingles, component_id, kept) per document.

    Two documents are connected if the Jaccard similarity of their shingle sets is at or above the
    threshold. ``component_id`` is the smallest id in the component, and that document is ``kept``.

    Null, empty and blank texts never match. Rows with the same id form one node, but each still
    gets an output row. A row with a null id joins the component of a document with an identical
    shingle set; if there is none, it is kept with a null component. Empty input returns an empty
    result. Long texts are not truncated, and other columns are ignored.
    """
    documents_df = documents_df.select(F.col("doc_id").cast("long"), "text")
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        sketches_df = stage(_compute_sketches(documents_df, settings))
        representatives_df = stage(
            sketches_df.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
            .groupBy("digest", "n_shingles", "buckets")
            .agg(F.min("doc_id").alias("node"))
        )
        members_df = stage(_build_neighbourhoods(representatives_df, settings, stage))
        candidates_df = documents_df.toDF("node", "text").join(
            members_df, "node", "left_semi"
        )
        roots_df = _verify_components(
            members_df, stage(candidates_df.distinct()), settings, stage
        )

        digest_roots_df = representatives_df.select("digest", "node").join(
            roots_df, "node", "left"
        )
        component_id = F.coalesce("parent", "node", "doc_id")
        return materialize(
            salted_join(
                sketches_df.drop("buckets"), digest_roots_df, ["digest"]
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    df: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    duplicates_df = materialize(
        cluster_near_duplicates(df, settings)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter(~F.col("kept") | (F.col("n_rows") > 1))
        .drop("n_rows")
    )
    flagged_df = lookup_join(
        nest_columns(df, (), doc_id=F.col("doc_id")), duplicates_df, ["doc_id"]
    )
    result_df = flagged_df.filter(F.col("kept").isNull()).select("row")
    if not duplicates_df.filter("kept").isEmpty():
        repeated_df = flagged_df.filter("kept").withColumn("text", F.col("row.text"))
        result_df = result_df.union(
            repeated_df.dropDuplicates(["doc_id", "text"]).select("row")
        )
    return unnest_columns(result_df, ())


def _compute_sketches(df: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, settings.shingle_words)
        n_permutations = settings.n_bands * settings.permutations_per_band
        keys = band_keys(
            shingle_sets.signatures(n_permutations, settings.seed), settings.n_bands
        )
        return struct_array(
            n_shingles=np.diff(shingle_sets.offsets),
            digest=pa.array(shingle_sets.digests(), pa.binary()),
            buckets=as_list_array(keys),
        )

    sketch_udf = make_text_udf(
        sketch_batch, "n_shingles long, digest binary, buckets array<long>"
    )
    return df.withColumn("sketch", sketch_udf(F.col("text"))).select(
        "doc_id", "sketch.*"
    )


def _build_neighbourhoods(
    nodes_df: DataFrame, settings: NearDuplicateSettings, stage: Stage
) -> DataFrame:
    """Return (anchor, node, weight) rows such that any two nodes in a bucket share an anchor.

    A bucket's anchor is the smallest node that shares any bucket with one of its members. The
    search is limited to two hops, so random collisions cannot chain into one huge neighbourhood.
    The weight is the fraction of a slice that the node occupies.
    """
    buckets_df = nodes_df.select(
        F.explode("buckets").alias("bucket"), "node", "n_shingles"
    )
    shared_df = (
        buckets_df.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter(F.col("first") < F.col("last"))
        .drop("last")
    )
    collisions_df = stage(
        salted_join(buckets_df, shared_df, ["bucket"]).dropna(subset="first")
    )
    # Each node has one bucket per band, which bounds the window partition size.
    anchors_df = (
        collisions_df.withColumn(
            "nearest", F.min("first").over(Window.partitionBy("node"))
        )
        .groupBy("bucket")
        .agg(F.min("nearest").alias("anchor"))
    )
    weight = F.greatest(
        F.max("n_shingles") / settings.slice_shingles,
        F.lit(1 / settings.slice_documents),
    )
    anchored_df = salted_join(collisions_df, anchors_df, ["bucket"])
    return anchored_df.groupBy("anchor", "node").agg(weight.alias("weight"))


def _verify_components(
    members_df: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    stage: Stage,
) -> DataFrame:
    """Cluster candidates by exact similarity and return (node, parent) edges to component roots."""
    n_slices = F.ceil(F.sum("weight")).alias("n_slices")
    slice_counts_df = stage(members_df.groupBy("anchor").agg(n_slices))
    sliced = lookup_join(members_df, slice_counts_df, ["anchor"]).withColumns(
        {"slice": _node_slice_id(F.col("n_slices")), "n_open": F.lit(1)}
    )
    roots_df = connected_components(_links_in_tiles(sliced, texts, settings))

    large_df = sliced.filter(F.col("n_slices") > 1).select("anchor", "node", "weight")
    assigned_df = stage(
        lookup_join(large_df, roots_df, ["node"]).withColumn(
            "parent", F.coalesce("parent", "node")
        )
    )
    multi_component_df = stage(_find_multi_component_neighbourhoods(assigned_df))
    fragmented_df = multi_component_df.filter(F.col("n_open") > OPEN_SLICE_THRESHOLD)
    if not fragmented_df.isEmpty():
        to_check_df = lookup_join(assigned_df, fragmented_df, ["anchor"]).dropna(
            subset="core"
        )
        isolated_df = _find_isolated_members(
            stage(to_check_df.select("anchor", "node")), texts, settings, stage
        )
        assigned_df = stage(
            assigned_df.join(isolated_df, ["anchor", "node"], "left_anti")
        )
        multi_component_df = stage(_find_multi_component_neighbourhoods(assigned_df))
    if multi_component_df.isEmpty():
        return roots_df
    n_open, n_core = F.col("n_open"), F.col("n_core")
    in_core = F.col("parent") == F.col("core")
    resliced_df = (
        lookup_join(assigned_df, multi_component_df, ["anchor"])
        .dropna(subset="core")
        .withColumn(
            "slice",
            F.when(in_core, n_open + _node_slice_id(n_core)).otherwise(
                _node_slice_id(n_open)
            ),
        )
        .withColumn("n_slices", n_open + n_core)
    )
    return connected_components(
        roots_df.union(_links_in_tiles(resliced_df, texts, settings))
    )


def _find_multi_component_neighbourhoods(assigned_df: DataFrame) -> DataFrame:
    """Return the neighbourhoods that contain more than one component.

    ``core`` is the largest component; ``n_core`` and ``n_open`` count the slices in and outside it.
    """
    return (
        assigned_df.groupBy("anchor", "parent")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("anchor")
        .agg(
            F.max_by("parent", F.struct("weight", "parent")).alias("core"),
            F.ceil(F.max("weight")).alias("n_core"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("n_open"),
        )
        .filter(F.col("n_open") > 0)
    )


def _find_isolated_members(
    members_df: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateSettings,
    stage: Stage,
) -> DataFrame:
    """Return the (anchor, node) members that cannot match any other node in their neighbourhood.

    Uses an upper bound on Jaccard similarity: a text's exclusive shingles are never in the
    intersection, and the other text's exclusive shingles always add to the union.
    """
    exclusive_df = _count_exclusive_shingles(
        texts.join(members_df, "node", "left_semi"), settings.shingle_words
    )
    counts_df = stage(
        members_df.join(exclusive_df, "node", "left").fillna(0, "n_private")
    )
    min_counts_df = stage(
        counts_df.groupBy("anchor").agg(F.min("n_private").alias("fewest"))
    )
    max_intersection = F.col("n_shingles") - F.col("n_private")
    min_union = F.col("n_shingles") + F.col("fewest")
    return (
        lookup_join(counts_df, min_counts_df, ["anchor"])
        .filter(100 * max_intersection < settings.similarity_percent * min_union)
        .select("anchor", "node")
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles that occur in only one text, returning (node, n_shingles, n_private).

    Nodes with multiple texts or no exclusive shingles are omitted.
    """

    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, shingle_words)
        return list_array(shingle_sets.offsets, shingle_sets.hashes.view(np.int64))

    multi_text_nodes_df = texts.groupBy("node").count().filter(F.col("count") > 1)
    return (
        texts.withColumn(
            "shingles", make_text_udf(hash_shingles, "array<long>")(F.col("text"))
        )
        .withColumn("n_shingles", F.size("shingles"))
        .select("node", "n_shingles", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n_texts"),
            *(F.min(c).alias(c) for c in ("node", "n_shingles"))
        )
        .filter(F.col("n_texts") == 1)
        .groupBy("node", "n_shingles")
        .agg(F.count("*").alias("n_private"))
        .join(multi_text_nodes_df, "node", "left_anti")
    )


def _node_slice_id(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_slices)


def _links_in_tiles(
    sliced: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find edges by comparing each neighbourhood's first ``n_open`` slices with all its slices."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        texts = tile["text"].combine_chunks()
        roots = nodes[
            cluster_similar_texts(
                texts, settings.shingle_words, settings.similarity_percent
            )
        ]
        return pa.table({"node": nodes, "parent": roots}).filter(roots < nodes)

    slice_id = F.col("slice")
    other_slice_id = F.col("other")
    n_tiles = F.when(slice_id < F.col("n_open"), F.col("n_slices")).otherwise(
        F.col("n_open")
    )
    min_slice = F.least(slice_id, other_slice_id)
    max_slice = F.greatest(slice_id, other_slice_id)
    # Scale the task count with the workload, and spread a large neighbourhood's tiles across
    # all tasks round-robin to avoid skew.
    workload = sliced.agg(F.sum(F.col("weight") * n_tiles)).first()[0] or 0
    parallelism = sliced.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(workload / SLICES_PER_TASK), parallelism)
    task_id = F.pmod(F.hash("anchor", min_slice) + max_slice, F.lit(n_tasks)).cast(
        "int"
    )
    return (
        sliced.join(texts, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"task": task_id, "tile": F.struct("anchor", min_slice, max_slice)}
        )
        .select("task", "tile", "node", F.col("text").cast("binary"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(verify_tile, "node long, parent long")
    )
