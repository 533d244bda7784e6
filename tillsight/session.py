"""Session defaults, tuning settings and helpers for running Spark jobs."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

TASK_ROWS_KEY = "spark.tillsight.taskRows"
BROADCAST_ROWS_KEY = "spark.tillsight.broadcastRows"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Target rows per aggregation task, which bounds the size of its hash table.
GROUPED_ROWS = 1_000_000


def build_session(app_name: str = "tillsight") -> SparkSession:
    """Get or create the SparkSession; master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).getOrCreate()


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group that a task may process; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "200000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for a shuffle stage; local mode defaults to the core count."""
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Estimate the task count for a materialized DataFrame, capped at the session's parallelism."""
    return max(
        min(math.ceil(df.count() / rows_per_task), get_parallelism(df.sparkSession)), 1
    )


def estimate_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to use every core and aggregate in bounded memory."""
    return max(math.ceil(rows / GROUPED_ROWS), get_parallelism(spark))


def spread(df: DataFrame, rows: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` so that about ``rows`` rows can be aggregated in bounded memory.

    Grouping by these keys, or a superset, then needs no further shuffle. For high-cardinality keys
    this outperforms map-side aggregation, whose hash table grows as large as the task's input.
    """
    return df.repartition(estimate_shuffle_partitions(df.sparkSession, rows), *keys)


def repartition_if_large(df: DataFrame, rows: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` if ``rows`` exceeds ``GROUPED_ROWS``; otherwise return ``df``."""
    return spread(df, rows, *keys) if keys and rows > GROUPED_ROWS else df


@contextmanager
def bounded_scans(spark: SparkSession, rows: int) -> Iterator[None]:
    """Split scans of ``rows`` rows into partitions of about ``task_rows``, where the files allow.

    This bounds each task's map-side aggregation hash table. A minimum partition count already set
    on the session is not overridden.
    """
    num_partitions = math.ceil(rows / task_rows(spark))
    should_set = (
        num_partitions > spark.sparkContext.defaultParallelism
        and not spark.conf.get(MIN_SCAN_PARTITIONS_KEY, None)
    )
    if should_set:
        spark.conf.set(MIN_SCAN_PARTITIONS_KEY, num_partitions)
    try:
        yield
    finally:
        if should_set:
            spark.conf.unset(MIN_SCAN_PARTITIONS_KEY)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
