"""Approximate cosine nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of centroids identifies
the vector's cell. A query probes cells in order of summed distance, generated lazily from a heap,
until it has enough candidates, which are then reranked on their original vectors. The required
candidate count depends on the data and is calibrated against exact search.
"""

from __future__ import annotations

import heapq
import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillsight.functions.draws import SEED
from tillsight.llm import arrays, search
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import create_small_table

ROWS_PER_CELL = 64
MIN_CENTROIDS = 48
# Bounds the cell table, which every task holds in memory. Oversized cells are split across shards.
MAX_CENTROIDS = 512
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.98
MIN_CANDIDATES = 400

# Cells that exceed the typical row count by this factor are checked for duplicate vectors.
_CELL_SKEW_FACTOR = 4
_KMEANS_ITERATIONS = 15
_QUERIES_PER_BATCH = 512
# Single-precision scores this close to a query's k-th best are recomputed in double precision.
_TOLERANCE = 1e-4

_log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroids for both vector halves, with shape (2, centroids, dimensions / 2)."""

    centroids: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.centroids.shape[2]

    @property
    def size(self) -> int:
        return self.centroids.shape[1]

    def distances(self, vectors: pa.Array) -> list[np.ndarray]:
        """Return the squared distances from each normalised vector to all centroids, per half."""
        halves = np.hsplit(
            _l2_normalize(_to_scaled_matrix(vectors, self.width))[:, : self.width], 2
        )
        return [
            _squared_distances(half, codebook)
            for half, codebook in zip(halves, self.centroids)
        ]

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first, second = self.distances(vectors)
        return (first.argmin(axis=1) * self.size + second.argmin(axis=1)).astype(
            np.int32
        )

    def traversals(self, vectors: pa.Array) -> Iterator[Iterator[int]]:
        """Return each vector's probe order: all cells from nearest to farthest."""
        return map(cells_by_distance, *self.distances(vectors))


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """Materialised ``vec_id``, ``embedding`` and ``cell`` entries, with per-cell row counts."""

    codebooks: Codebooks
    entries: DataFrame
    cell_rows: list[int]


def build(
    vectors: DataFrame, centroids: int | None = None, sample_rows: int = SAMPLE_ROWS
) -> MultiIndex:
    """Index all valid ``vec_id`` and ``embedding`` rows into ``centroids`` squared cells.

    The codebooks are fitted on at most ``sample_rows`` rows. By default they scale with the table,
    from ``MIN_CENTROIDS`` to ``MAX_CENTROIDS``, so that a cell holds about ``ROWS_PER_CELL`` rows.

    Rows are excluded if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Short vectors are treated as zero-padded, duplicate rows are indexed separately, and
    other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    row_count, max_dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dim = 2 * math.ceil((max_dim or 1) / 2)
    if centroids is None:
        centroids = min(
            max(math.isqrt(row_count // ROWS_PER_CELL), MIN_CENTROIDS), MAX_CENTROIDS
        )
    sample = _l2_normalize(
        _to_scaled_matrix(
            _sample(valid_df, row_count, sample_rows, SEED).toArrow()["embedding"], dim
        )
    )
    # Deduplicate the sample: of several identical initial centroids, only the first gets any rows.
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    codebooks = Codebooks(
        np.stack([_fit_kmeans(half, centroids) for half in np.hsplit(sample, 2)])
    )

    @arrow_udf("int")
    def assign_cell(embedding: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(embedding))

    return _index_with_cell_counts(
        codebooks, materialize(valid_df.withColumn("cell", assign_cell("embedding")))
    )


def estimate_candidates_for_recall(
    index: MultiIndex,
    k: int,
    recall: float = TARGET_RECALL,
    num_queries: int = CALIBRATION_QUERIES,
) -> int:
    """Estimate the number of candidates per query needed to reach ``recall`` at ``k``.

    Runs an exact search for ``num_queries`` rows sampled from the index, then locates each true
    neighbour in its query's probe order. The result is at least ``MIN_CANDIDATES``.
    """
    index = _prune_duplicate_vectors(index, k)
    queries = materialize(
        _sample(index.entries, sum(index.cell_rows), num_queries, SEED + 1)
    )
    ground_truth = broadcast(
        find_exact_neighbours(index, queries, k).select("query_id", "vec_id")
    )
    neighbours = (
        index.entries.join(ground_truth, "vec_id")
        .select("query_id", "vec_id", "cell")
        .distinct()
    )
    cells_by_query = dict(
        neighbours.groupBy("query_id").agg(collect_list("cell")).collect()
    )
    query_table = queries.toArrow()
    depths = []
    for query_id, cells in zip(
        query_table["vec_id"], index.codebooks.traversals(query_table["embedding"])
    ):
        remaining = Counter(cells_by_query.get(query_id.as_py(), []))
        rows_scanned = 0
        while remaining:
            cell = next(cells)
            depths += [rows_scanned + 1] * remaining.pop(cell, 0)
            rows_scanned += index.cell_rows[cell]
    candidates = max(math.ceil(np.quantile(depths or [0], recall)), MIN_CANDIDATES)
    _log.info(
        "Recall %.2f takes %d of %d rows per query.",
        recall,
        candidates,
        sum(index.cell_rows),
    )
    return candidates


def find_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    candidates: int,
    shard_rows: int = search.ROWS_PER_SHARD,
    block_queries: int = search.QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours among roughly ``candidates`` probed rows.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (double-precision cosine similarity),
    with ties broken by the smaller id. Rows with the query's own id are excluded. Invalid queries
    (see ``build``) return no rows. If queries share an id, only the greatest vector is searched.

    Consecutive cells are partitioned into shards, so a large cell spans several. A query is routed
    only to the shards of the cells it probes, and a shard is replicated once per block of its
    queries. Duplicate vectors that cannot win a tie-break are neither scored nor counted as
    candidates.
    """
    index = _prune_duplicate_vectors(index, k)
    spark = queries.sparkSession
    codebooks = index.codebooks
    cell_rows = index.cell_rows
    first_shard = arrays.lengths_to_offsets(cell_rows)[:-1] // shard_rows
    shard_count = np.maximum(np.array(cell_rows) // shard_rows, 1)

    def plan_probes(cells: Iterator[int]) -> dict[int, list[int]]:
        cells_by_shard: dict[int, list[int]] = {}
        candidate_count = 0
        for cell in filter(cell_rows.__getitem__, cells):
            for shard in shards_by_cell[cell]:
                cells_by_shard.setdefault(shard, []).append(cell)
            candidate_count += cell_rows[cell]
            if candidate_count > max(candidates, k):
                break
        return cells_by_shard

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, cells in enumerate(codebooks.traversals(batch["embedding"])):
                probes = plan_probes(cells)
                yield (
                    batch.take(np.full(len(probes), row_idx))
                    .append_column("shard", pa.array(probes.keys(), pa.int64()))
                    .append_column(
                        "cells", pa.array(probes.values(), pa.list_(pa.int32()))
                    )
                )

    shard_ranges = list(
        zip(range(len(cell_rows)), first_shard.tolist(), shard_count.tolist())
    )
    shards_by_cell = [range(first, first + count) for _, first, count in shard_ranges]
    schema = "query_id long, embedding array<double>, shard long, cells array<int>"
    routed_queries = materialize(
        _prepare_queries(queries).mapInArrow(route_queries, schema)
    )
    block_counts = routed_queries.groupBy("shard").agg(
        ceil(F.count("*") / block_queries).alias("blocks")
    )
    block_counts = materialize(block_counts)
    shard_layout = create_small_table(
        spark, shard_ranges, {"cell": "int", "first_shard": "long", "shards": "long"}
    )
    shard = col("first_shard") + search.hash_bucket("vec_id", col("shards"))
    sharded_entries = (
        index.entries.join(broadcast(shard_layout), "cell")
        .select("vec_id", "embedding", "cell", shard.alias("shard"))
        .join(block_counts, "shard")
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    block = search.hash_bucket("query_id", col("blocks"))
    sharded_queries = routed_queries.join(block_counts, "shard").withColumn(
        "block", block
    )
    return search.search_shards(
        sharded_queries, sharded_entries, partial(_rerank, k=k), "double", k
    )


def find_exact_neighbours(index: MultiIndex, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of a small query set by brute force."""
    num_shards = max(math.ceil(sum(index.cell_rows) / search.ROWS_PER_SHARD), 1)
    all_shards = explode(sequence(lit(0).cast("long"), lit(num_shards - 1)))
    single_block_cols = {"block": lit(0), "cell": lit(0), "cells": array(lit(0))}
    sharded_queries = (
        _prepare_queries(queries)
        .withColumn("shard", all_shards)
        .withColumns(single_block_cols)
    )
    sharded_entries = index.entries.withColumns(
        {"shard": search.hash_bucket("vec_id", num_shards), **single_block_cols}
    )
    return search.search_shards(
        sharded_queries, sharded_entries, partial(_rerank, k=k), "double", k
    )


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Lazily yield cells ``i * len(second) + j`` in ascending order of ``first[i] + second[j]``."""
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    row_distances = first[rows].tolist()
    column_distances = second[columns].tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] * len(columns) + columns[j]
        if j + 1 < len(columns):
            heapq.heappush(
                frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
            )
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
            )


def _index_with_cell_counts(codebooks: Codebooks, entries: DataFrame) -> MultiIndex:
    counts = Counter(dict(entries.groupBy("cell").count().collect()))
    return MultiIndex(
        codebooks, entries, [counts[cell] for cell in range(codebooks.size**2)]
    )


def _prune_duplicate_vectors(index: MultiIndex, k: int) -> MultiIndex:
    """Prune duplicate vectors from skewed cells without changing any query's exact top ``k``.

    Duplicates always tie, and ties are broken by the smaller id. Since one id may be the query's
    own, only the ``k + 1`` smallest can ever be returned, each at most ``k`` times. Without
    pruning, every query in a large duplicate group would score the whole group, and the duplicates
    would exhaust other queries' candidate budgets.
    """
    typical_rows = max(sum(index.cell_rows) / len(index.cell_rows), ROWS_PER_CELL)
    skewed_cells = [
        (cell,)
        for cell, count in enumerate(index.cell_rows)
        if count > _CELL_SKEW_FACTOR * typical_rows
    ]
    if not skewed_cells:
        return index
    skewed_df = broadcast(
        create_small_table(index.entries.sparkSession, skewed_cells, {"cell": "int"})
    )
    # Spark applies the row number limit within each task, before shuffling the duplicates.
    row_number = F.row_number().over(
        Window.partitionBy("cell", "embedding").orderBy("vec_id")
    )
    pruned_df = materialize(
        index.entries.join(skewed_df, "cell", "semi")
        .groupBy(*index.entries.columns)
        .count()
        .withColumn("place", row_number)
        .where(col("place") <= k + 1)
        .withColumn("repeat", explode(sequence(lit(1), least("count", lit(k)))))
        .select(*index.entries.columns)
    )
    return _index_with_cell_counts(
        index.codebooks,
        pruned_df.unionByName(index.entries.join(skewed_df, "cell", "anti")),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    is_nonzero = exists("embedding", lambda x: x != 0)
    return df.where(isnotnull("vec_id") & search.is_finite("embedding") & is_nonzero)


def _prepare_queries(vectors: DataFrame) -> DataFrame:
    by_id = _filter_valid_vectors(vectors).groupBy(col("vec_id").alias("query_id"))
    return by_id.agg(F.max("embedding").cast("array<double>").alias("embedding"))


def _sample(df: DataFrame, row_count: int, sample_size: int, seed: int) -> DataFrame:
    """Deterministically sample at most ``sample_size`` of the ``row_count`` rows."""
    sample_key = pmod(
        xxhash64(lit(seed), "vec_id", "embedding"), lit(max(row_count, 1))
    )
    return (
        df.where(sample_key < 2 * sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )


def _to_scaled_matrix(vectors: pa.Array, min_dim: int) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to keep their squares in range."""
    dim = np.diff(arrays.values_and_offsets(vectors)[1]).max(initial=min_dim)
    matrix = arrays.to_padded_matrix(vectors, dim).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / _l2_norms(matrix)[:, None]).astype(np.float32)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        _l2_norms(points)[:, None] ** 2
        - 2 * points @ centroids.T
        + _l2_norms(centroids) ** 2
    )


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit k-means centroids, initialised from the first points of a shuffled sample."""
    centroids = np.resize(points, (num_clusters, points.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        membership = (
            _squared_distances(points, centroids).argmin(axis=1)
            == np.arange(num_clusters)[:, None]
        )
        sizes = membership.sum(axis=1, keepdims=True)
        np.divide(
            membership.astype(np.float32) @ points,
            sizes,
            out=centroids,
            where=sizes > 0,
        )
    return centroids


def _rerank(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` among the shard's rows in the ``cells`` it probes."""
    shard = shard.sort_by("cell")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(shard["embedding"], 0)
    unit_vectors = _l2_normalize(vectors)
    norms = _l2_norms(vectors)
    dim = vectors.shape[1]
    results = []
    for batch in block.to_batches(_QUERIES_PER_BATCH):
        query_ids = batch["query_id"].to_numpy()
        queries = _to_scaled_matrix(batch["embedding"], dim)
        approx_scores = _cell_scores(
            _l2_normalize(queries)[:, :dim], batch["cells"], unit_vectors, shard["cell"]
        )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        for query_id, query, query_norm, scores in zip(
            query_ids, queries, _l2_norms(queries), approx_scores
        ):
            probed_scores = scores[scores > -np.inf]
            cutoff = (
                np.partition(probed_scores, -k)[-k] if len(probed_scores) >= k else -1
            )
            shortlist = np.flatnonzero(scores >= cutoff - _TOLERANCE)
            cosines = (vectors[shortlist] * query[:dim]).sum(axis=1) / (
                norms[shortlist] * query_norm
            )
            top_k = np.lexsort((ids[shortlist], -cosines))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[shortlist[top_k]], cosines[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _cell_scores(
    queries: np.ndarray,
    probed_cells: pa.Array,
    vectors: np.ndarray,
    vector_cells: pa.ChunkedArray,
) -> np.ndarray:
    """Compute query-vector inner products within probed cells, with ``-inf`` elsewhere."""
    cells, offsets = arrays.values_and_offsets(probed_cells)
    order = np.argsort(cells)
    query_idx = np.repeat(np.arange(len(queries)), np.diff(offsets))[order]
    cells = cells[order]
    vector_cells = vector_cells.to_numpy()
    scores = np.full((len(queries), len(vectors)), -np.inf, np.float32)
    for start, end in pairwise(arrays.run_offsets(cells)):
        cell_slice = slice(
            *np.searchsorted(vector_cells, [cells[start], cells[start] + 1])
        )
        scores[query_idx[start:end], cell_slice] = (
            queries[query_idx[start:end]] @ vectors[cell_slice].T
        )
    return scores
