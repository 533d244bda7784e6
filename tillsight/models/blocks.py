"""Block-wise aggregation of NumPy statistics over a DataFrame of vectors.

Clustering compares every customer with hundreds of centres. Each task processes blocks of rows
and emits a matrix of partial sums whose size is independent of the number of customers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillsight.session import cached, register_pickle_by_value, estimate_task_count

BLOCK_ROWS = 4096
ROWS_PER_TASK = 2000

# Maximum number of values collected directly; larger results are first aggregated with a shuffle.
DIRECT_SUMS = 1_000_000

register_pickle_by_value(__name__)


def repartition_and_cache(points: DataFrame) -> AbstractContextManager[DataFrame]:
    """Repartition vectors evenly, with a partition count based on data size, and cache them."""
    return cached(points.repartition(estimate_task_count(points, ROWS_PER_TASK)))


def as_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert numeric Arrow columns to a matrix of doubles with one row per record."""
    return np.column_stack(
        [np.asarray(column, dtype=float) for column in table.columns]
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield as_matrix(batch.slice(start, BLOCK_ROWS))


def _as_record_batch(matrix: np.ndarray, names: list[str]) -> pa.RecordBatch:
    return pa.record_batch(list(np.ascontiguousarray(matrix.T)), names=names)


def filter_blocks(
    points: DataFrame, predicate: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Filter a DataFrame of doubles by the row mask that ``predicate`` returns for each block."""
    names = points.columns

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield _as_record_batch(block[predicate(block)], names)

    return points.mapInArrow(filter_partition, points.schema)


def _collect_partition_summaries(
    points: DataFrame,
    summary_fn: Callable[[Iterator[np.ndarray]], np.ndarray],
    shape: tuple[int, int],
    merge_fn: Callable[[list[str]], Column],
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the rows of each partition's summary matrix, along with their row indices.

    Large results are aggregated with ``merge_fn`` before being collected.
    """
    names = [f"value_{column}" for column in range(shape[1])]

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexed_summary = np.column_stack(
            [np.arange(shape[0]), summary_fn(_iter_blocks(batches))]
        )
        yield _as_record_batch(indexed_summary, ["row", *names])

    summaries = points.mapInArrow(
        summarise_partition, ", ".join(f"{name} double" for name in ["row", *names])
    )
    if points.rdd.getNumPartitions() * math.prod(shape) > DIRECT_SUMS:
        summaries = (
            summaries.groupBy("row")
            .agg(merge_fn(names).alias("all"))
            .select("row", "all.*")
        )
    collected = as_matrix(summaries.toArrow())
    return collected[:, 1:], collected[:, 0].astype(int)


def sum_over_blocks(
    points: DataFrame,
    block_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``block_fn(block)``, a matrix of the given shape, over all blocks of rows."""
    partial_sums, row_indices = _collect_partition_summaries(
        points,
        lambda blocks: sum(map(block_fn, blocks), np.zeros(shape)),
        shape,
        lambda names: struct(*map(F.sum, names)),
    )
    total = np.zeros(shape)
    np.add.at(total, row_indices, partial_sums)
    return total


def argmax_over_blocks(
    points: DataFrame,
    block_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Return each row of ``block_fn(block)`` from the block that maximises its first value."""

    def merge_max(best: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        return np.where(candidate[:, :1] > best[:, :1], candidate, best)

    candidates, row_indices = _collect_partition_summaries(
        points,
        lambda blocks: reduce(
            merge_max, map(block_fn, blocks), np.full(shape, -np.inf)
        ),
        shape,
        lambda names: F.max(struct(*names)),
    )
    desc_order = np.argsort(-candidates[:, 0])
    return candidates[desc_order][
        np.unique(row_indices[desc_order], return_index=True)[1]
    ]


def squared_distances(block: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances, with one row per centre and one column per point."""
    total = np.zeros((len(centres), len(block)))
    for point_coords, centre_coords in zip(
        np.ascontiguousarray(block.T), centres.T, strict=True
    ):
        diffs = point_coords - centre_coords[:, None]
        diffs *= diffs
        total += diffs
    return total


def membership_matrix(labels: np.ndarray, num_clusters: int) -> np.ndarray:
    """One-hot encode cluster labels, with one row per cluster and one column per point."""
    return (labels == np.arange(num_clusters)[:, None]).astype(float)
