"""Session configuration for partitioned writes that skip the sort by partition column."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_FILE_WRITERS_PER_TASK = 32

_active_writes: Counter[SparkSession] = Counter()
_lock = threading.Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already sets a limit.

    Without them, each task of a partitioned write buffers all its rows to sort them by partition.
    Contexts may overlap across threads; the last one to exit restores the session config.
    """
    with _lock:
        owns_config = (
            spark in _active_writes
            or spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
        )
        if owns_config:
            spark.conf.set(MAX_FILE_WRITERS_KEY, _MAX_FILE_WRITERS_PER_TASK)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            if owns_config:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_FILE_WRITERS_KEY)
