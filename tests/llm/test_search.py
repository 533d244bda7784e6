"""Tests for multi-index and MaxScore search against a brute-force reference."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tests.llm.corpus import VECTOR_SCHEMA, create_df, with_conflicting_columns
from tests.support import rows
from tillsight.llm import max_score, multi_index, queries

SPARSE_VECTOR_SCHEMA = {
    "vec_id": "long",
    "terms": "array<long>",
    "weights": "array<long>",
}
INVALID_VECTORS = [
    (9001, None),
    (9002, [1.0, None]),
    (9003, [float("nan"), 1.0]),
    (9004, [1.0, float("-inf")]),
    (None, [1.0, 1.0]),
]


def reference_top_k(ids, scores, query_indices, k):
    return [
        (int(ids[q]), rank, int(ids[row]), scores[q][row].item())
        for q in query_indices
        for rank, row in enumerate(
            [row for row in np.lexsort((ids, -scores[q])) if ids[row] != ids[q]][:k],
            start=1,
        )
    ]


def cosine_similarities(matrix):
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    return [
        (matrix * row).sum(axis=1) / (norms * norm) for row, norm in zip(matrix, norms)
    ]


def load_sample_vectors(data_dir):
    table = pq.read_table(Path(data_dir, "embeddings.parquet")).sort_by("vec_id")
    return table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist())


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_heap_yields_all_cells_ordered_by_summed_distance():
    first, second = np.random.default_rng(1).random((2, 9))
    expected = np.argsort(np.add.outer(first, second).ravel()).tolist()
    assert list(multi_index.cells_by_distance(first, second)) == expected


def test_clustered_vectors_reach_target_recall_with_few_candidates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(80, 16)).repeat(100, axis=0) + 0.3 * rng.normal(
        size=(8000, 16)
    )
    vectors = create_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    index = multi_index.build(vectors, sample_rows=2000)
    candidates = multi_index.estimate_candidates_for_recall(index, 5)
    assert sum(index.cell_rows) == 8000 and candidates < 800
    actual = rows(
        multi_index.find_neighbours(
            index, vectors.where("vec_id % 50 = 0"), 5, candidates
        )
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    scores = {q: unit_vectors @ unit_vectors[q] for q in range(0, 8000, 50)}
    assert recall(actual, reference_top_k(np.arange(8000), scores, scores, 5)) >= 0.95


def test_exhaustive_search_is_exact_across_sharded_cells_and_query_blocks(spark):
    matrix = np.random.default_rng(2).normal(size=(150, 5))
    matrix[::3] = matrix[0]
    matrix[1, 2:] = 0
    ids = np.array([*range(149), 2])
    matrix[149] = matrix[2]
    records = list(zip(ids.tolist(), matrix.tolist()))
    records[1] = (1, matrix[1, :2].tolist())
    records += [*INVALID_VECTORS, (9005, [0.0, 0.0]), (9006, [])]
    vectors = with_conflicting_columns(create_df(spark, records, VECTOR_SCHEMA))
    index = multi_index.build(vectors, centroids=4)
    expected = reference_top_k(ids, cosine_similarities(matrix), range(149), 4)
    actual = multi_index.find_neighbours(
        index, vectors, 4, 150, shard_rows=16, block_queries=40
    )
    assert rows(actual) == expected
    assert rows(multi_index.find_exact_neighbours(index, vectors, 4)) == expected


def test_duplicate_vectors_tie_exactly_without_consuming_candidate_budget(spark):
    matrix = np.random.default_rng(3).normal(size=(1000, 6))
    matrix[100:] = matrix[0]
    ids = np.array([*range(992), *[0] * 6, 101, 101])
    vectors = create_df(spark, list(zip(ids.tolist(), matrix.tolist())), VECTOR_SCHEMA)
    index = multi_index.build(vectors, centroids=4)
    assert sum(index.cell_rows) == 1000
    assert all(
        len(np.unique(codebook, axis=0)) == 4 for codebook in index.codebooks.centroids
    )
    actual = multi_index.find_neighbours(index, vectors, 4, candidates=120)
    assert rows(actual) == reference_top_k(
        ids, cosine_similarities(matrix), range(992), 4
    )


@pytest.mark.parametrize(
    "records", [[], INVALID_VECTORS, [(1, [1e200])], [(1, [1e200]), (2, [-1e-200])]]
)
def test_multi_index_returns_all_candidates_when_fewer_than_k(spark, records):
    vectors = create_df(spark, records, VECTOR_SCHEMA)
    index = multi_index.build(vectors)
    actual = multi_index.find_neighbours(
        index, vectors, 5, multi_index.estimate_candidates_for_recall(index, 5)
    )
    assert rows(actual) == (
        [(1, 1, 2, -1.0), (2, 1, 1, -1.0)] if len(records) == 2 else []
    )


def test_nearest_neighbours_on_sample_embeddings(spark, samples_dir):
    larger_dir = f"{samples_dir}/sf0.1"
    ids, matrix = load_sample_vectors(larger_dir)
    scores = cosine_similarities(matrix)
    actual = rows(queries.nearest_neighbours(spark, larger_dir))
    assert (
        recall(actual, reference_top_k(ids, scores, np.flatnonzero(ids % 50 == 0), 5))
        >= 0.9
    )
    assert all(score == scores[query][row] for query, _, row, score in actual)


@pytest.mark.parametrize("largest", [3, 100_000, 2**29])
def test_max_score_is_exact_on_sparse_signed_weights(spark, largest):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest // 2, largest, (500, 40)) * (
        rng.random((500, 40)) < 0.1
    )
    matrix[::7], matrix[5], matrix[-1] = matrix[0], 0, matrix[1]
    ids = np.array([*range(499), 1])
    records = [
        (n, (np.flatnonzero(row) * 1000 - 7).tolist(), row[row != 0].tolist())
        for n, row in zip(ids.tolist(), matrix)
    ]
    records += [
        (600, None, None),
        (605, [1, 2], [1, None]),
        (610, [1], [1, 1]),
        (None, [1], [1]),
    ]
    vectors = with_conflicting_columns(create_df(spark, records, SPARSE_VECTOR_SCHEMA))
    actual = max_score.top_k(
        vectors, vectors.where("vec_id % 5 = 0"), 7, 300, block_queries=40
    )
    assert rows(actual) == reference_top_k(ids, matrix @ matrix.T, range(0, 499, 5), 7)


def test_max_score_falls_back_to_zero_and_negative_scores(spark):
    records = [
        (1, [1.0, 0.0]),
        (2, [-0.01, 0.5]),
        (3, [0.0, 0.0]),
        (4, []),
        *INVALID_VECTORS,
    ]
    vectors = max_score.quantize_vectors(create_df(spark, records, VECTOR_SCHEMA), 64)
    actual = max_score.top_k(vectors, vectors.where("vec_id = 1"), 20)
    assert rows(actual) == [(1, 1, 3, 0), (1, 2, 4, 0), (1, 3, 2, -64)]
    assert max_score.top_k(vectors.limit(0), vectors, 3).count() == 0
    assert max_score.top_k(vectors, vectors.limit(0), 3).count() == 0


def test_non_essential_terms_contribute_to_competitive_row_scores():
    postings = np.array([[9, 0, 8, 0], [1, 2, 0, 2], [0, 1, 1, 1]])
    term_indices = np.array([[0, 1, 2]])
    weights = np.array([[1, 1, 1]])
    _, row, score = max_score.find_competitive_rows(
        postings, term_indices, weights, np.array([9])
    )
    assert (row.tolist(), score.tolist()) == ([0], [10])


def test_top_inner_products_on_sample_embeddings(spark, small_dir):
    ids, matrix = load_sample_vectors(small_dir)
    quantized = np.floor(64 * matrix).astype(np.int64)
    expected = reference_top_k(
        ids, quantized @ quantized.T, np.flatnonzero(ids % 20 == 0), 20
    )
    assert rows(queries.top_inner_products(spark, small_dir)) == expected


def test_large_table_uses_more_cells_and_maintains_recall(spark):
    def make_component(dimension):
        centre = F.hash(col("id") % 3000, lit(dimension)) / 2**31
        return centre + F.hash("id", lit(dimension), lit("noise")) / 2**36

    vectors = spark.range(300_000).select("id", array(*map(make_component, range(8))))
    vectors = vectors.toDF("vec_id", "embedding")
    index = multi_index.build(vectors)
    assert index.codebooks.size == 68 and sum(index.cell_rows) == 300_000
    candidates = multi_index.estimate_candidates_for_recall(index, k=5)
    assert candidates < 3000

    actual = multi_index.find_neighbours(
        index, vectors.where("vec_id % 2999 = 0"), 5, candidates
    ).collect()
    unit_vectors = np.stack(vectors.toArrow().sort_by("vec_id")["embedding"].to_numpy())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    nearest = {
        n: np.argsort(-(unit_vectors @ unit_vectors[n]))[1:6]
        for n in range(0, 300_000, 2999)
    }
    assert sum(row.vec_id in nearest[row.query_id] for row in actual) >= 0.9 * 5 * len(
        nearest
    )
