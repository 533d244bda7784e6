"""Shared vector search helpers: cogroup query blocks with vector shards and merge the results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 16_384


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def hash_bucket(key: str, n_buckets: int | Column) -> Column:
    """Hash ``key`` to a uniformly distributed bucket in ``[0, n_buckets)``."""
    return pmod(xxhash64(key), lit(n_buckets))


def search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    k: int,
) -> DataFrame:
    """Run ``search_fn`` per ``shard`` and ``block`` and rank each query's top ``k`` across shards.

    ``search_fn`` returns ``query_id``, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.
    """
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    empty_result = to_arrow_schema(schema).empty_table()

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_fn(block, shard) if len(block) and len(shard) else empty_result

    # Re-alias the columns to avoid ambiguous references when both sides derive from one DataFrame.
    vectors = vectors.toDF(*vectors.columns)
    cogrouped = queries.groupBy("shard", "block").cogroup(
        vectors.groupBy("shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search_cogroup, schema)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def top_k_indices(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each query's top ``k`` candidates, by query and then descending score."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    sorted_queries = query_ids[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries) < k
    ]
