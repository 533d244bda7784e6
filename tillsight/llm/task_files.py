"""Direct file I/O from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import MissingInputError, TillsightError
from tillsight.sources import filesystem
from tillsight.sources.store import COMPLETE_MARKER

MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI; raise if it is not empty."""
    if filesystem.find(spark, folder, "*"):
        raise TillsightError(f"{folder} is not empty.")
    filesystem.make_folder(spark, folder)
    return filesystem.qualify_path(spark, folder)


def commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Write the file manifest, mark ``folder`` as complete and return the stored manifest."""
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    filesystem.touch(manifest.sparkSession, f"{folder}/{COMPLETE_MARKER}")
    return read_manifest(manifest.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed folder's manifest, which excludes orphan files from failed tasks."""
    if not filesystem.exists(spark, f"{folder}/{COMPLETE_MARKER}"):
        raise MissingInputError(f"{folder} has not been written to the end.")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))


@contextmanager
def creating(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    arrow_fs, path = _resolve_filesystem(address)
    temp_path = f"{posixpath.dirname(path)}/.pending-{uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, path)


def open_stream(address: str) -> pa.NativeFile:
    """Open a file for sequential reads, inferring compression from its extension."""
    arrow_fs, path = _resolve_filesystem(address)
    return arrow_fs.open_input_stream(path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, path = _resolve_filesystem(address)
    return arrow_fs.open_input_file(path)
