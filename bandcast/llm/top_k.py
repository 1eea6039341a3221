"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
dimensions are split into ``n_lists`` slices. Each slice yields a list of partial scores, and a
candidate's total score is the sum of its partial scores across all lists.

1. Each partition reports the top ``k`` entries of its lists. The k-th highest total among them is
   a safe cutoff, since it is a lower bound on the true k-th score.
2. The cutoffs are broadcast. A total can reach its cutoff only if some partial score reaches
   ``cutoff / n_lists``, so only those are collected. Their upper bounds prune most candidates.
3. The remaining candidates' missing partial scores are looked up, and the exact totals are ranked.

Each partition holds all lists for its candidates, so lookups are local. Candidates are never
shuffled, and each phase emits at most ``k`` rows per query and partition, regardless of ties.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandcast.llm.arrays import enumerate_segments, run_starts
from bandcast.sources.workspace import create_scratch_dir, staged

# Vector components per broadcast block of queries (32 MB).
MAX_BLOCK_VALUES = 1 << 22
TILE_QUERIES = 256
TILE_CANDIDATES = 2_048

# Squared norm limits within which partial scores are exact as doubles or fit in a long, respectively.
_EXACT_DOUBLE_LIMIT = 2.0**52
_SAFE_LONG_LIMIT = 2.0**61
_NO_CUTOFF = -(2**62)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

# Maps a tile's partial scores and query slice to a mask of selected (query, candidate) pairs.
Selector = Callable[[np.ndarray, slice], np.ndarray]


class _Hits(NamedTuple):
    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def merged(self, other: "_Hits", k: int) -> "_Hits":
        """Merge with ``other`` and return the top ``k`` hits per query."""
        query, vec_id, score = map(np.concatenate, zip(self, other))
        order = np.lexsort((vec_id, -score, query))
        starts = np.flatnonzero(run_starts(query[order]))
        top_idx = order[enumerate_segments(np.diff(starts, append=len(order)))[1] < k]
        return _Hits(query[top_idx], vec_id[top_idx], score[top_idx])


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null, NaN or infinite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, n_lists: int = 2
) -> DataFrame:
    """Return the top ``k`` candidates per query as (query_id, rank, vec_id, score), ranked from 1.

    Both inputs have columns ``vec_id`` and ``vector``, an integer array. Ties go to the smaller id,
    and a query never matches its own id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, vector or component are dropped, as are vectors whose norm could overflow a
    score. Shorter vectors are zero-padded. Queries are deduplicated, while duplicate candidate rows
    are ranked separately. If either input is empty, the result is empty. Other columns are
    ignored.
    """
    if k < 1 or n_lists < 1:
        raise ValueError("k and n_lists must be positive.")
    spark = queries.sparkSession
    candidates = _usable(candidates)
    results_path = create_scratch_dir(spark).path
    with staged(_usable(queries).distinct()) as distinct_queries:
        n_values = (
            distinct_queries.agg(F.count("*") * (F.max(F.size("vector")) + 1)).first()[
                0
            ]
            or 0
        )
        n_blocks = math.ceil(n_values / MAX_BLOCK_VALUES)
        for block_id in range(n_blocks):
            block = distinct_queries.filter(
                F.pmod(F.hash("vec_id", "vector"), F.lit(n_blocks)) == block_id
            )
            _search_block(block.toArrow(), candidates, k, n_lists, results_path)
    return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)


def _usable(df: DataFrame) -> DataFrame:
    vector = F.col("vector")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & (squared_norm <= _SAFE_LONG_LIMIT)
    )
    return valid_df.select(F.col("vec_id").cast("long"), vector.cast("array<long>"))


def _search_block(
    block: pa.Table, candidates: DataFrame, k: int, n_lists: int, path: str
) -> None:
    """Run the three phases for one block of queries and append the results to a Parquet table."""
    sc = candidates.sparkSession.sparkContext
    vectors = block["vector"].combine_chunks()
    width = pc.max(vectors.value_lengths()).as_py() or 0
    queries = sc.broadcast(
        (block["vec_id"].to_numpy(), _to_padded_matrix(vectors, width))
    )
    search = partial(_rank_selected_candidates, queries, candidates, k, n_lists)

    # Select k + 1 entries because a list may contain the query itself.
    initial_hits = search(
        lambda partial_scores, _: _select_top_n_per_list(partial_scores, k + 1)
    )
    kth_scores = (
        initial_hits.filter(F.col("rank") == k).select("query", "score").toArrow()
    )
    lower_bounds = np.full(len(block), _NO_CUTOFF)
    lower_bounds[kth_scores["query"].to_numpy()] = kth_scores["score"].to_numpy()
    cutoffs = sc.broadcast(lower_bounds)

    results = search(
        lambda partial_scores, tile: _select_by_upper_bound(
            partial_scores, cutoffs.value[tile]
        )
    )
    results.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(
        path
    )
    queries.destroy()
    cutoffs.destroy()


def _select_top_n_per_list(partial_scores: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the (query, candidate) pairs in the top ``n`` of at least one list."""
    cutoff_idx = max(partial_scores.shape[2] - n, 0)
    return (
        partial_scores
        >= np.partition(partial_scores, cutoff_idx, axis=2)[:, :, cutoff_idx, None]
    ).any(axis=0)


def _select_by_upper_bound(
    partial_scores: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    """Flag pairs that may reach the cutoff, treating scores below the uniform threshold as unknown."""
    cutoffs = cutoffs[:, None]
    max_unknown_score = -(-cutoffs // len(partial_scores)) - 1
    return np.maximum(partial_scores, max_unknown_score).sum(axis=0) >= cutoffs


def _rank_selected_candidates(
    queries: Broadcast, candidates: DataFrame, k: int, n_lists: int, select: Selector
) -> DataFrame:
    """Compute total scores for the selected pairs and rank the top ``k`` per query."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_matrix = queries.value
        empty_hits = _Hits(*np.empty((3, 0), np.int64))
        hits_by_tile = dict.fromkeys(range(0, len(query_ids), TILE_QUERIES), empty_hits)
        for ids, vectors in _iter_candidate_tiles(batches, query_matrix.shape[1]):
            for start, current_hits in hits_by_tile.items():
                tile = slice(start, start + TILE_QUERIES)
                partial_scores = _compute_partial_scores(
                    query_matrix[tile], vectors, n_lists
                )
                rows, columns = np.nonzero(
                    select(partial_scores, tile) & (query_ids[tile, None] != ids)
                )
                new_hits = _Hits(
                    start + rows,
                    ids[columns],
                    partial_scores[:, rows, columns].sum(axis=0),
                )
                hits_by_tile[start] = current_hits.merged(new_hits, k)
        for hits in hits_by_tile.values():
            yield pa.record_batch({**hits._asdict(), "query_id": query_ids[hits.query]})

    local_hits = candidates.mapInArrow(
        scan_partition, "query long, vec_id long, score long, query_id long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return local_hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _iter_candidate_tiles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), TILE_CANDIDATES):
            tile = batch.slice(start, TILE_CANDIDATES)
            yield tile["vec_id"].to_numpy(), _to_padded_matrix(tile["vector"], width)


def _compute_partial_scores(
    queries: np.ndarray, candidates: np.ndarray, n_lists: int
) -> np.ndarray:
    """Compute exact partial scores, indexed by list, query and candidate."""
    matrices = [matrix.astype(np.float64) for matrix in (queries, candidates)]
    if (
        max(np.square(matrix).sum(axis=1).max() for matrix in matrices)
        > _EXACT_DOUBLE_LIMIT
    ):
        matrices = [queries, candidates]
    slices = zip(*(np.array_split(matrix, n_lists, axis=1) for matrix in matrices))
    return np.array([left @ right.T for left, right in slices], np.int64)


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width``. Truncated components would be multiplied by zero."""
    truncated = pc.list_slice(vectors, 0, width + 1)
    matrix = np.zeros((len(vectors), width + 1), np.int64)
    matrix[enumerate_segments(truncated.value_lengths().to_numpy())] = (
        truncated.flatten().to_numpy()
    )
    return matrix[:, :width]
