"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Rows and queries are both split into blocks of bounded size, and each (query block, row block) pair is processed in
one task. The task sorts the rows once per dimension, scans the sorted lists from both ends and fully scores every row
it encounters. The values at the current depth give an upper bound on the score of all unseen rows, and a query
terminates as soon as that bound cannot beat its k-th result. The per-block results are then merged per query.

Early termination depends on the data: it is effective for few or skewed dimensions, but saves little for dozens of
independent ones. The result is exact either way. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from mirrorhouse.llm.tasks import ship_package

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 8192

# Number of queries that share one scan of the sorted lists. Bounds the size of the score matrix.
QUERIES_PER_SCAN = 256

# float64 represents integers exactly up to this value and multiplies much faster than int64.
_MAX_EXACT_FLOAT64_INT = 2**53
_SCORE_SENTINEL = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null for one that is null, not finite or overflows 64 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    key: str = "vec_id",
    vector_col: str = "vector",
    exclude_self: bool = True,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` rows with the largest inner product per query.

    Both inputs need an integer ``key`` and an integer array ``vector_col``; other columns are ignored. Ties go to the
    smaller key. With ``exclude_self``, rows with the query's key are excluded. Rows and queries with a null key, vector
    or vector element are dropped. Shorter vectors are zero-padded. Duplicate rows are separate candidates, while
    queries are deduplicated. Vectors whose scores might overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(rows.sparkSession)
    queries = _filter_valid_vectors(queries, key, vector_col).distinct()
    rows = _filter_valid_vectors(rows, key, vector_col)
    num_row_blocks = max(math.ceil(rows.count() / rows_per_block), 1)
    num_query_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    versioned = queries.withColumn("version", F.xxhash64("vector"))
    grouped_queries = _group_into_blocks(
        versioned, "query_block", num_query_blocks, "row_block", num_row_blocks
    )
    grouped_rows = _group_into_blocks(
        rows, "row_block", num_row_blocks, "query_block", num_query_blocks
    )

    def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_block(query_block, row_block, k, exclude_self)

    block_results = grouped_queries.cogroup(grouped_rows).applyInArrow(
        search, "query_id long, version long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id", "version").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = block_results.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """A block of vectors, ordered by key, with one sorted list per dimension."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray) -> None:
        self.keys = keys
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        self.scored_pairs = 0

    def search(
        self, queries: np.ndarray, k: int, query_keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` scores and their row indices for each query. Missing results have index -1.

        A positive weight needs its list in descending order and a negative one in ascending order. Reading from both
        ends lets all queries share one scan.
        """
        num_rows = len(self.keys)
        scores = np.full((len(queries), k), _SCORE_SENTINEL)
        indices = np.full((len(queries), k), -1)
        is_seen = np.zeros(num_rows, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not is_seen.all():
            next_depth = min(depth + depth // 2 + 1, num_rows)
            scanned = np.union1d(
                self.order[depth:next_depth],
                self.order[num_rows - next_depth : num_rows - depth],
            )
            new_indices = scanned[~is_seen[scanned]]
            depth = next_depth
            is_seen[new_indices] = True
            weights = queries[active]
            new_scores = (weights @ self.vectors[new_indices].T).astype(np.int64)
            self.scored_pairs += new_scores.size
            if query_keys is not None:
                new_scores[query_keys[active, None] == self.keys[new_indices]] = (
                    _SCORE_SENTINEL
                )
            scores[active], indices[active] = _merge_top_k(
                scores[active], indices[active], new_scores, new_indices
            )
            if depth < num_rows:
                upper_bound = np.maximum(
                    weights * self.values[depth],
                    weights * self.values[num_rows - 1 - depth],
                ).sum(axis=1)
                # An unseen row that only equals the k-th score could still win the tie-break on key.
                active = active[upper_bound >= scores[active, -1]]
        return scores, indices


def _merge_top_k(
    scores: np.ndarray,
    indices: np.ndarray,
    new_scores: np.ndarray,
    new_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``new_scores`` into each query's top-k results. ``new_indices`` must be in ascending order."""
    k = scores.shape[1]
    candidate_indices = np.broadcast_to(new_indices, new_scores.shape)
    if len(new_indices) > k:
        kth_score = np.partition(new_scores, -k, axis=1)[:, [-k]]
        is_better = new_scores > kth_score
        is_tied = new_scores == kth_score
        remaining_slots = k - is_better.sum(axis=1, keepdims=True)
        is_top_k = is_better | (
            is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
        )
        new_scores = new_scores[is_top_k].reshape(-1, k)
        candidate_indices = candidate_indices[is_top_k].reshape(-1, k)
    scores = np.hstack([scores, new_scores])
    indices = np.hstack([indices, candidate_indices])
    top_order = np.lexsort((indices, ~scores), axis=1)[:, :k]
    return np.take_along_axis(scores, top_order, axis=1), np.take_along_axis(
        indices, top_order, axis=1
    )


def _search_block(
    queries: pa.Table, rows: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    rows = rows.sort_by("key")
    weights, vectors = _to_padded_matrices(
        queries["vector"].combine_chunks(), rows["vector"].combine_chunks()
    )
    sorted_lists = SortedLists(rows["key"].to_numpy(), vectors)
    query_keys = queries["key"].to_numpy()
    scores, indices = np.empty((2, len(queries), k), np.int64)
    for start in range(0, len(queries), QUERIES_PER_SCAN):
        batch = slice(start, start + QUERIES_PER_SCAN)
        scores[batch], indices[batch] = sorted_lists.search(
            weights[batch], k, query_keys[batch] if exclude_self else None
        )
    is_result = indices >= 0
    matched_queries = queries.take(np.nonzero(is_result)[0])
    results = {
        "vec_id": sorted_lists.keys[indices[is_result]],
        "score": scores[is_result],
    }
    return pa.table(
        {
            "query_id": matched_queries["key"],
            "version": matched_queries["version"],
            **results,
        }
    )


def _to_padded_matrices(queries: pa.Array, rows: pa.Array) -> list[np.ndarray]:
    """Zero-pad both inputs to the same width, using the fastest dtype that keeps their inner products exact."""
    lengths = [vectors.value_lengths().to_numpy() for vectors in (queries, rows)]
    width = max(vector_lengths.max(initial=1) for vector_lengths in lengths)
    matrices = [
        np.zeros((len(vector_lengths), width), np.int64) for vector_lengths in lengths
    ]
    for matrix, vectors, vector_lengths in zip(
        matrices, (queries, rows), lengths, strict=True
    ):
        matrix[np.arange(width) < vector_lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
    score_bound = np.dot(
        *(np.abs(matrix.astype(float)).max(axis=0, initial=0) for matrix in matrices)
    )
    if score_bound >= 2**63:
        raise OverflowError(
            "inner products of these vectors may not fit 64 bits; quantize them more coarsely"
        )
    return (
        [matrix.astype(float) for matrix in matrices]
        if score_bound < _MAX_EXACT_FLOAT64_INT
        else matrices
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    typed = df.select(
        F.col(key).cast("bigint").alias("key"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    return typed.filter(F.col("key").isNotNull() & ~F.exists("vector", F.isnull))


def _group_into_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> GroupedData:
    """Hash each row into one block and replicate it for every block of the other side.

    Hashing the key spreads out identical vectors, and hashing the partition ID spreads out duplicate rows.
    """
    row_hash = F.xxhash64("key", "vector", F.spark_partition_id())
    bucketed = df.withColumn(block_col, F.pmod(row_hash, F.lit(num_blocks)).cast("int"))
    replicated = bucketed.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )
    return replicated.groupBy("query_block", "row_block")
