"""Exact top-k search by integer inner product with MaxScore (Turtle and Flood, 1995).

Rows are sparse vectors: ``terms`` with signed integer ``weights``. A shard's postings are read in
windows of rows by ascending id. In each window, a query's terms are sorted by the upper bound on
their score contribution. The lowest-bound terms, which together cannot exceed the query's current
k-th best score, are non-essential. Only essential postings are traversed; the others are probed,
highest bound first, while a row remains competitive. The per-shard top-k results are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
)

from tillsight.llm import arrays, search
from tillsight.sources.scratch import materialize

_INITIAL_WINDOW_SIZE = 64
_MAX_WINDOW_SIZE = 1024
_QUERIES_PER_BATCH = 128


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantize each ``embedding`` to weights ``floor(scale * x)``, with dimensions as terms.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    return vectors.where(search.is_finite("embedding")).select(
        "vec_id",
        transform("embedding", lambda _, dimension: dimension).alias("terms"),
        transform("embedding", lambda x: floor(scale * x.cast("double"))).alias(
            "weights"
        ),
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_shard: int = search.ROWS_PER_SHARD,
    block_queries: int = search.QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id``, distinct integer ``terms`` and their ``weights``. Rows with a null
    in these are dropped, and other columns are ignored. All vectors except those with the query's
    id are candidates, even if they score zero or less, and ties go to the smaller id. Duplicate
    rows get consecutive ranks; queries are deduplicated by id, keeping the maximum
    ``(terms, weights)``. Empty input gives empty output. Weights so large that a score could
    exceed 62 bits raise an error.
    """
    vectors = materialize(_filter_valid_vectors(vectors))
    unique_queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.max(struct("terms", "weights")).alias("vector"))
        .select("query_id", "vector.*")
    )
    num_shards = max(math.ceil(vectors.count() / rows_per_shard), 1)
    num_blocks = max(math.ceil(unique_queries.count() / block_queries), 1)

    def bucket_and_replicate(
        df: DataFrame,
        key: str,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replica_ids = sequence(lit(0).cast("long"), lit(num_replicas - 1))
        bucketed = df.withColumn(bucket_col, search.hash_bucket(key, num_buckets))
        return bucketed.withColumn(replica_col, explode(replica_ids))

    return search.search_shards(
        bucket_and_replicate(
            unique_queries, "query_id", "block", num_blocks, "shard", num_shards
        ),
        bucket_and_replicate(
            vectors, "vec_id", "shard", num_shards, "block", num_blocks
        ),
        partial(search_shard, k=k),
        "long",
        k,
    )


@dataclass(frozen=True, eq=False)
class PostingsWindow:
    """An inverted index over consecutive rows, mapping sorted ``terms`` to rows and weights."""

    ids: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> PostingsWindow:
        terms, row_offsets = arrays.values_and_offsets(table["terms"])
        weights, _ = arrays.values_and_offsets(table["weights"])
        order = np.argsort(terms, kind="stable")
        rows = np.repeat(np.arange(len(table)), np.diff(row_offsets))[order]
        list_offsets = arrays.run_offsets(terms[order])
        ids = table["vec_id"].to_numpy()
        return cls(
            ids, terms[order][list_offsets[:-1]], list_offsets, rows, weights[order]
        )

    def unpacked(self, query_terms: np.ndarray) -> np.ndarray:
        """Return the posting lists of ``query_terms`` as a dense matrix of shape (terms, rows)."""
        _, term_idx, list_idx = np.intersect1d(
            query_terms, self.terms, True, return_indices=True
        )
        sizes = np.diff(self.bounds)[list_idx]
        shifts = np.repeat(
            self.bounds[list_idx] - arrays.lengths_to_offsets(sizes)[:-1], sizes
        )
        posting_idx = shifts + np.arange(len(shifts))
        matrix = np.zeros((len(query_terms), len(self.ids)), np.int64)
        matrix[np.repeat(term_idx, sizes), self.rows[posting_idx]] = self.weights[
            posting_idx
        ]
        return matrix


def search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows of one shard for each query in a block."""
    windows = list(_iter_windows(shard.sort_by("vec_id")))
    max_abs_weight = max(
        np.abs(window.weights.astype(float)).max(initial=0) for window in windows
    )
    results = []
    for batch in block.to_batches(_QUERIES_PER_BATCH):
        query_ids = batch["query_id"].to_numpy()
        width = np.diff(arrays.values_and_offsets(batch["terms"])[1]).max(initial=1)
        weights = arrays.to_padded_matrix(batch["weights"], width)
        terms, term_idx = np.unique(
            arrays.to_padded_matrix(batch["terms"], width), return_inverse=True
        )
        score_dtype = _select_score_dtype(
            max_abs_weight * np.abs(weights.astype(float)).sum(axis=1).max()
        )
        term_idx = term_idx.reshape(weights.shape)
        weights = weights.astype(score_dtype)
        top_hits = np.empty((3, 0), np.int64)
        for window in windows:
            postings = window.unpacked(terms).astype(score_dtype)
            thresholds = _kth_scores(top_hits, len(batch), k).astype(score_dtype)
            query, row, score = find_competitive_rows(
                postings, term_idx, weights, thresholds
            )
            hits = np.stack([query, window.ids[row], score.astype(np.int64)])
            top_hits = np.concatenate(
                [top_hits, hits[:, hits[1] != query_ids[query]]], axis=1
            )
            top_hits = top_hits[:, search.top_k_indices(*top_hits, k)]
        results.append((query_ids[top_hits[0]], top_hits[1], top_hits[2]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def find_competitive_rows(
    postings: np.ndarray,
    term_idx: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return query, row and score arrays for window rows that exceed a query's score threshold.

    Query ``q`` applies ``weights[q, j]`` to the posting list ``postings[term_idx[q, j]]``.
    """
    max_weights = postings.max(axis=1, initial=0)
    min_weights = postings.min(axis=1, initial=0)
    upper_bounds = np.maximum(
        weights * max_weights[term_idx], weights * min_weights[term_idx]
    )
    bound_order = np.argsort(upper_bounds, axis=1)
    term_idx, weights, upper_bounds = (
        np.take_along_axis(arr, bound_order, axis=1)
        for arr in (term_idx, weights, upper_bounds)
    )
    # A partial score must exceed cutoffs[q, n] while query q's n lowest-bound terms are unscored.
    cutoffs = thresholds[:, None] - np.pad(
        upper_bounds.cumsum(axis=1), ((0, 0), (1, 0))
    )
    is_essential = cutoffs[:, 1:] < 0
    num_pending = (~is_essential).sum(axis=1)

    essential = np.zeros((len(term_idx), len(postings)), postings.dtype)
    np.add.at(
        essential,
        (np.nonzero(is_essential)[0], term_idx[is_essential]),
        weights[is_essential],
    )
    traversed = essential.any(axis=0)
    partial_scores = essential[:, traversed] @ postings[traversed]

    all_queries = np.arange(len(term_idx))
    candidates = np.flatnonzero(
        partial_scores > cutoffs[all_queries, num_pending][:, None]
    )
    score = partial_scores.take(candidates)
    query, row = np.divmod(candidates, postings.shape[1])
    while len(query) and num_pending.any():
        weight = np.where(num_pending > 0, weights[all_queries, num_pending - 1], 0)
        list_start = term_idx[all_queries, num_pending - 1] * postings.shape[1]
        num_pending = np.maximum(num_pending - 1, 0)
        score += weight.take(query) * postings.take(list_start.take(query) + row)
        candidates = np.flatnonzero(
            score > cutoffs[all_queries, num_pending].take(query)
        )
        query = query.take(candidates)
        row = row.take(candidates)
        score = score.take(candidates)
    return query, row, score


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long").alias("vec_id"),
        "terms",
        col("weights").cast("array<long>").alias("weights"),
    )
    is_complete = F.size(array_compact("terms")) + F.size(array_compact("weights"))
    is_complete = is_complete == 2 * greatest(F.size("terms"), F.size("weights"))
    return vectors.where(isnotnull("vec_id") & isnotnull("terms") & is_complete)


def _iter_windows(shard: pa.Table) -> Iterator[PostingsWindow]:
    """Yield windows that start small, as nothing can be pruned until a query has ``k`` results."""
    offset, size = 0, _INITIAL_WINDOW_SIZE
    while offset < len(shard):
        yield PostingsWindow.of(shard.slice(offset, size))
        offset = offset + size
        size = min(2 * size, _MAX_WINDOW_SIZE)


def _select_score_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents all scores and their differences exactly."""
    for bits, dtype in ((23, np.float32), (52, np.float64), (62, np.int64)):
        if max_score < 2**bits:
            return dtype
    raise OverflowError("The weights are too large for scores of 62 bits.")


def _kth_scores(top_hits: np.ndarray, num_queries: int, k: int) -> np.ndarray:
    """Return each query's k-th best score, or a sentinel below any score if it has fewer hits."""
    query, _, score = top_hits
    counts = np.bincount(query, minlength=num_queries)
    thresholds = np.full(num_queries, -(2**62))
    thresholds[counts == k] = score[counts.cumsum()[counts == k] - 1]
    return thresholds
