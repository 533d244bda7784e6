"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written to shared storage rather than cached on executors, so they survive
executor loss. Each application creates its own subdirectory and deletes only that on exit.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillsight.errors import TillsightError
from tillsight.session import get_parallelism
from tillsight.sources import filesystem
from tillsight.sources.folders import unsorted_writes

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FILES_PER_TASK = 8
_FILE_ROWS = 30_000

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory; only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise TillsightError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(filesystem.make_session_folder(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = filesystem.make_session_folder(spark, get_checkpoint_folder(spark))
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path scoped to the current ``step``, or else to the application."""
    return (
        f"{_step_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """Scope scratch files to this context so that long-running jobs do not fill the disk."""
    with filesystem.temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def enable_checkpoints(spark: SparkSession) -> None:
    """Let MLlib truncate lineage, even if the checkpoint directory was configured after startup."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_application_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to avoid recomputing it on reuse.

    Parquet also gives the optimizer accurate size statistics and enables column pruning.
    """
    return _write_and_reload(df, new_temp_path(df.sparkSession, "table"))


def materialize_step(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch files."""
    path = new_temp_path(spark, "table")
    with step(spark):
        return _write_and_reload(build(), path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, partition_key: Column, folder: str
) -> dict[str, str]:
    """Write all partitions to a new directory at once and return their paths by partition value.

    File size is capped so that a partition from a contiguous input range still has enough files
    for all tasks. The output is a full copy of the table, so zstd is used to save space.
    """
    rows_per_file = max(
        df.count() // (_FILES_PER_TASK * get_parallelism(df.sparkSession)), _FILE_ROWS
    )
    writer = df.withColumn("part", partition_key).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    with unsorted_writes(df.sparkSession):
        writer.partitionBy("part").parquet(folder, compression="zstd")
    partition_dirs = filesystem.find(df.sparkSession, folder, "part=*")
    return {name.removeprefix("part="): f"{folder}/{name}" for name in partition_dirs}
