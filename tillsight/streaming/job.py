"""Shared support for streaming jobs: file sources, checkpointing and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillsight.session import SHUFFLE_PARTITIONS_KEY, get_parallelism
from tillsight.sources import filesystem, scratch
from tillsight.sources.schemas import INPUT_SCHEMAS, to_ddl
from tillsight.sources.store import Store

# A backlog is processed in micro-batches of about this size, each checkpointed separately.
BYTES_PER_BATCH = 256 * 2**30

# These jobs accept arbitrarily late data, so no watermark bounds the state; keep it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the callback that writes each micro-batch given its batch ID."""

    name: str
    stream: DataFrame
    store_batch: Callable[[DataFrame, int], Any]
    output_mode: str = "append"

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch and clean up its scratch files."""
        with scratch.step(batch_df.sparkSession):
            self.store_batch(batch_df, batch_id)


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``inbox/<input table>/``.

    Checkpoints are kept in the store alongside the job's tables, so a new instance using the same
    store resumes where the previous one stopped.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, store: Store) -> None:
        self.store = store
        self.spark = store.spark

    @abstractmethod
    def flows(self, *streams: DataFrame) -> Sequence[Flow]:
        """Define the job's flows, given one stream per entry in ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the batches written so far."""

    def start(self, inbox: str, **trigger: Any) -> list[StreamingQuery]:
        """Start one query per flow; ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        flows = self.flows(
            *(self._read(f"{inbox}/{name}", name) for name in self.inputs)
        )
        with _state_store_defaults(self.spark):
            return [
                flow.stream.writeStream.outputMode(flow.output_mode)
                .option("checkpointLocation", self.store.path(f"progress/{flow.name}"))
                .foreachBatch(flow.handle)
                .trigger(**trigger)
                .start()
                for flow in flows
            ]

    def catch_up(self, inbox: str) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        queries = self.start(inbox, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _read(self, folder: str, table_name: str) -> DataFrame:
        return (
            self._arrivals(folder)
            .schema(to_ddl(INPUT_SCHEMAS[table_name]))
            .parquet(folder)
        )

    def _arrivals(self, folder: str) -> DataStreamReader:
        filesystem.make_folder(self.spark, folder)
        reader = self.spark.readStream
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
        )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, unless already configured."""
    defaults = {**_STATE_SETTINGS, SHUFFLE_PARTITIONS_KEY: str(get_parallelism(spark))}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key_columns``, no matter how late duplicates arrive.

    Streaming deduplication shuffles every row, so exact duplicates are first removed within each
    Arrow batch. This keeps a retry storm on one key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )
