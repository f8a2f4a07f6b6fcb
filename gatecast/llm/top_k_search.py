"""Exact top-k inner product search with MaxScore (Turtle and Flood, "Query Evaluation: Strategies and Optimizations").

Each dimension of an integer vector is treated as a term. The vectors are dense, so each posting list is stored
as a plain column of weights, which supports both sequential scans and random access without decoding.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gatecast.llm.arrays import find_run_offsets, expand_segment_indices
from gatecast.operators.ordered import top_n_per_group

# Rows per block (score bounds are computed per block), and queries evaluated against a block at a time.
_BLOCK_ROWS = 512
_QUERY_GROUP = 256
# Sentinel below any real score, with enough headroom to subtract bounds without overflowing int64.
_NO_SCORE = -(2**62)


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component as ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = 65_536,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` corpus rows for each query by inner product.

    Both inputs need a ``vec_id`` and an integer array ``vector``. The output has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. Each task searches one shard of about ``shard_rows`` rows for one block of about
    ``block_queries`` queries. The per-shard results are then merged, so neither input is collected or broadcast.

    Ties are broken by ascending ``vec_id``. Rows with a null id, vector or component are dropped, shorter vectors
    are zero-padded, and corpus rows are not deduplicated. Queries with the same id share one result list.
    The result is empty if either input is empty. The search fails if scores could exceed 62 bits.
    """
    queries = _filter_valid_vectors(queries).distinct()
    corpus = _filter_valid_vectors(corpus)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    min_shards = math.ceil(
        corpus.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    n_shards = max(math.ceil(corpus.count() / shard_rows), min_shards)

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id", "vector"), n_buckets).cast("int")
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        return bucketed.withColumn(replica_col, replica_id).groupBy("block", "shard")

    cogrouped = group_by_tile(queries, "block", n_blocks, "shard", n_shards).cogroup(
        group_by_tile(corpus, "shard", n_shards, "block", n_blocks)
    )
    candidates = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    merged = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return merged.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def max_score_search(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query indices, row indices and scores of all pairs that score above the query's threshold.

    ``weights`` has shape (queries, terms) and ``postings`` has shape (terms, rows). With a query's terms sorted by
    ascending upper bound, those whose cumulative bound does not exceed the threshold are non-essential. Essential
    posting lists are scanned in full. Non-essential terms are then probed in descending order of bound, only for
    rows that can still exceed the threshold.
    """
    bounds = np.maximum(
        weights * postings.max(axis=1), weights * postings.min(axis=1)
    ).clip(0)
    term_order = np.argsort(bounds, axis=1)
    cumulative_bounds = np.cumsum(
        np.take_along_axis(bounds, term_order, axis=1), axis=1, dtype=np.int64
    )
    is_essential = np.empty(weights.shape, bool)
    np.put_along_axis(
        is_essential, term_order, cumulative_bounds > thresholds[:, None], axis=1
    )

    partial_scores = np.zeros((len(weights), postings.shape[1]), postings.dtype)
    for term, posting_list in enumerate(postings):
        active_queries = np.flatnonzero(is_essential[:, term] & (weights[:, term] != 0))
        partial_scores[active_queries] += (
            weights[active_queries, term, None] * posting_list
        )

    # cutoffs[q, n] is the partial score a row must exceed while query q's n lowest-bound terms are still unprobed.
    cutoffs = thresholds[:, None] - np.pad(cumulative_bounds, ((0, 0), (1, 0)))
    all_queries = np.arange(len(weights))
    n_unprobed = (~is_essential).sum(axis=1)
    query_idx, row_idx = np.nonzero(
        partial_scores > cutoffs[all_queries, n_unprobed][:, None]
    )
    scores = partial_scores[query_idx, row_idx]
    while len(query_idx) and n_unprobed.any():
        terms = term_order[all_queries, n_unprobed - 1]
        scores += (weights[all_queries, terms] * (n_unprobed > 0))[
            query_idx
        ] * postings[terms[query_idx], row_idx]
        n_unprobed = (n_unprobed - 1).clip(0)
        competitive = np.flatnonzero(
            scores > cutoffs[all_queries, n_unprobed][query_idx]
        )
        query_idx = query_idx[competitive]
        row_idx = row_idx[competitive]
        scores = scores[competitive]
    return query_idx, row_idx, scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` rows within one shard.

    Rows are scanned in id order, so a later row must strictly exceed the k-th score to qualify.
    """
    shard = shard.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    row_ids = shard["vec_id"].to_numpy()
    weights, vectors = _build_padded_matrices(queries["vector"], shard["vector"])
    best_scores = np.full((len(query_ids), k), _NO_SCORE)
    best_ids = np.zeros((len(query_ids), k), np.int64)
    for row_start in range(0, len(row_ids), _BLOCK_ROWS):
        postings = np.ascontiguousarray(vectors[row_start : row_start + _BLOCK_ROWS].T)
        for query_start in range(0, len(query_ids), _QUERY_GROUP):
            group = slice(query_start, query_start + _QUERY_GROUP)
            query_idx, row_idx, scores = max_score_search(
                weights[group], postings, best_scores[group, -1]
            )
            ids = row_ids[row_start + row_idx]
            eligible = (ids != query_ids[group][query_idx]) | (not skip_own_id)
            _merge_top_k(
                best_scores[group],
                best_ids[group],
                query_idx[eligible],
                scores[eligible],
                ids[eligible],
            )
    query_idx, rank = np.nonzero(best_scores > _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": best_ids[query_idx, rank],
            "score": best_scores[query_idx, rank],
        }
    )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new hits into each query's sorted top-k list in place. Hits must be ordered by query and id."""
    if not len(query_idx):
        return
    offsets = find_run_offsets(query_idx)
    k = scores.shape[1]
    hit_queries, (segment, position) = query_idx[offsets[:-1]], expand_segment_indices(
        np.diff(offsets)
    )
    padding = ((0, 0), (0, position.max() + 1))
    all_scores = np.pad(scores[hit_queries], padding, constant_values=_NO_SCORE)
    all_ids = np.pad(ids[hit_queries], padding)
    all_scores[segment, k + position], all_ids[segment, k + position] = (
        new_scores,
        new_ids,
    )
    top_k = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
    scores[hit_queries], ids[hit_queries] = np.take_along_axis(
        all_scores, top_k, 1
    ), np.take_along_axis(all_ids, top_k, 1)


def _build_padded_matrices(
    queries: pa.ChunkedArray, corpus: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both inputs to zero-padded matrices of equal width, using int32 if all scores fit and int64 otherwise."""
    lengths = [
        pc.list_value_length(vectors).to_numpy() for vectors in (queries, corpus)
    ]
    width = max(int(row_lengths.max(initial=1)) for row_lengths in lengths)
    matrices = [
        np.zeros((len(row_lengths), width), np.int64) for row_lengths in lengths
    ]
    for matrix, row_lengths, vectors in zip(matrices, lengths, (queries, corpus)):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
    score_bound = np.dot(
        *(np.abs(matrix, dtype=float).max(axis=0, initial=1) for matrix in matrices)
    )
    if score_bound >= -_NO_SCORE:
        raise OverflowError(
            "inner products of these vectors may not fit 62 bits; quantise them more coarsely"
        )
    return [
        matrix.astype(np.int32) if score_bound < 2**31 else matrix
        for matrix in matrices
    ]
