"""Tables updated in numbered batches, for incremental and streaming jobs.

Each batch is a separate entry in the store, so a failed batch is never visible and a replayed
batch overwrites itself. A job that derives batch n from ``read(before=n)`` is therefore idempotent:
it can be interrupted at any point and rerun without losing or duplicating data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillsight.functions.dates import to_calendar_date
from tillsight.session import repartition_if_large
from tillsight.sources.schemas import to_ddl
from tillsight.sources.store import Store

# Compaction fan-in: this many batches form a snapshot, this many snapshots a larger one, and so on.
BATCHES_PER_SNAPSHOT = 8
NUM_BUCKETS = 4096


def _cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def bucket_id(column: str) -> Column:
    """Return a row's hash bucket id for tables bucketed by ``column``."""
    return pmod(xxhash64(column), lit(NUM_BUCKETS)).cast("int")


def get_bucket_sizes(df: DataFrame, column: str, size: Column) -> dict[int, int]:
    """Return the sum of ``size`` for each hash bucket of ``column``."""
    return dict(df.groupBy(bucket_id(column)).agg(F.sum(size)).collect())


def collect_bucket_ids(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct bucket ids of ``column``; there are at most ``NUM_BUCKETS``."""
    return [bucket for (bucket,) in df.select(bucket_id(column)).distinct().collect()]


class AppendTable:
    """An append-only table written in batches.

    ``time`` is a SQL expression for a row's timestamp, used to read only recent rows. Its date is
    also stored, because Spark pushes down Parquet filters on dates but not on ``timestamp_ntz``.
    ``bucket_by`` is the column to hash-bucket rows by, so that reads can prune buckets.

    Setting either, or a ``condense`` function, marks a table that later batches read back. Its old
    batches are compacted into progressively larger snapshots, so a read opens only a few folders.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: Mapping[str, str],
        time: str | None = None,
        bucket_by: str | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.store = store
        self.name = name
        self.layout = dict(schema)
        self.time = time
        self.bucket_by = bucket_by
        self.condense = condense

    def batches(self) -> list[int]:
        """Return the ids of all committed batches. Requires a directory listing."""
        return [int(name[-10:]) for name in self.store.versions(f"{self.name}/batch-*")]

    def last_before(
        self, before: float, list_batches: Callable[[], list[int]] | None = None
    ) -> int | None:
        """Return the latest committed batch id below ``before``.

        Skips the directory listing if batch ``before - 1`` exists.
        """
        if before <= 0:
            return None
        if before < math.inf and self.store.has(self._entry(before - 1)):
            return before - 1
        return max(
            (
                batch_id
                for batch_id in (list_batches or self.batches)()
                if batch_id < before
            ),
            default=None,
        )

    def note(self, batch_id: int) -> str | None:
        """Return the note stored with a batch, if any."""
        return self.store.note(self._entry(batch_id))

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        note: str | None = None,
        is_gathered: bool = False,
    ) -> DataFrame:
        """Write or overwrite a batch with ``df`` and return the stored rows.

        Set ``is_gathered`` to skip the shuffle if ``df`` is already partitioned by bucket.
        """
        if self.time or self.bucket_by or self.condense:
            self._snapshot_if_due(batch_id)
        return self._write(self._entry(batch_id), df, note, is_gathered)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it is not committed."""
        is_committed = batch_id >= 0 and self.store.has(self._entry(batch_id))
        return self._rows([self._entry(batch_id)] if is_committed else [])

    def read(
        self,
        before: float = math.inf,
        after: Column | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read all batches with an id below ``before``.

        Optionally filters to rows with a timestamp later than ``after`` and to ``buckets``.
        """
        return self._rows([entry for entry, _ in self._parts(before)], after, buckets)

    def _entry(self, batch_id: int, prefix: str = "batch") -> str:
        return f"{self.name}/{prefix}-{batch_id:010d}"

    def _parts(self, before: float) -> list[tuple[str, tuple[int, int]]]:
        """List the entries covering all batches below ``before``, newest first.

        Each item is ``(entry, (first_batch_id, batch_count))``.
        """
        parts, list_batches = [], cache(self.batches)
        while (batch_id := self.last_before(before, list_batches)) is not None:
            snapshot_note = self.store.note(self._entry(batch_id, "snapshot"))
            before, batch_count = (
                map(int, snapshot_note.split()) if snapshot_note else (batch_id, 1)
            )
            parts.append(
                (
                    self._entry(batch_id, "snapshot" if snapshot_note else "batch"),
                    (before, batch_count),
                )
            )
        return parts

    def _snapshot_if_due(self, batch_id: int) -> None:
        """Compact earlier batches if due, excluding the current one because it may be replayed."""
        parts = self._parts(batch_id)
        total_batches = 0
        compaction = None
        for num_parts, (_, (first_batch_id, batch_count)) in enumerate(parts, start=1):
            total_batches += batch_count
            if total_batches >= BATCHES_PER_SNAPSHOT * batch_count:
                compaction = [
                    entry for entry, _ in parts[:num_parts]
                ], f"{first_batch_id} {total_batches}"
        if compaction:
            entries, note = compaction
            self._write(
                self._entry(self.last_before(batch_id), "snapshot"),
                self._rows(entries),
                note,
            )

    def _write(
        self, entry: str, df: DataFrame, note: str | None, is_gathered: bool = False
    ) -> DataFrame:
        df = _cast_to_schema(df, self.layout)
        if self.time:
            df = df.withColumn(
                "_day", to_calendar_date(expr(self.time))
            ).sortWithinPartitions("_day")
        if self.bucket_by:
            df = df.withColumn("_bucket", bucket_id(self.bucket_by))
            df = df if is_gathered else df.hint("rebalance", "_bucket")
            df = df.sortWithinPartitions("_bucket")
        return self.store.write(entry, df, note).select(*self.layout)

    def _rows(
        self,
        entries: list[str],
        after: Column | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        if not entries:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in self.layout.items()
            )
            return self.store.spark.range(1).selectExpr(*null_columns).limit(0)
        schema = to_ddl({**self.layout, "_day": "date", "_bucket": "int"})
        df = self.store.spark.read.schema(schema).parquet(
            *map(self.store.location, entries)
        )
        if after is not None:
            df = df.where(
                (col("_day") >= to_calendar_date(after)) & (expr(self.time) > after)
            )
        if buckets is not None and len(buckets) < NUM_BUCKETS:
            df = df.where(f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
        df = df.select(*self.layout)
        return self.condense(df) if self.condense and len(entries) > 1 else df


class KeyedTable:
    """A merge-on-read table in which each batch upserts or deletes rows by key.

    A batch writes only its changes; reads and snapshots keep the latest row per key.
    ``time`` and ``bucket_by``, if set, must be key columns.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: Mapping[str, str],
        key: Sequence[str],
        time: str | None = None,
        bucket_by: str | None = None,
    ) -> None:
        self.layout = dict(schema)
        self.key = list(key)
        changelog_schema = {**schema, "_batch": "bigint", "_is_deleted": "boolean"}
        self.changes = AppendTable(
            store, name, changelog_schema, time, bucket_by, self._newest
        )

    def batches(self) -> list[int]:
        """Return the ids of all committed batches."""
        return self.changes.batches()

    def upsert(self, df: DataFrame, batch_id: int, note: str | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key."""
        metadata_columns = {"_batch": lit(batch_id), "_is_deleted": lit(False)}
        self.changes.add(df.withColumns(metadata_columns), batch_id, note)

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: int, num_rows: int = 0
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences.

        ``num_rows`` is the row count of the larger side, used to bound memory per join task.
        """

        def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
            row_struct = struct(*self.layout).alias(name)
            partitioned = repartition_if_large(
                _cast_to_schema(df, self.layout), num_rows, *self.key
            )
            return partitioned.select(*self.key, row_struct)

        changes = (
            prepare_join_side(old_df, "old")
            .join(prepare_join_side(new_df, "new"), self.key, "full")
            .where("old IS DISTINCT FROM new")
            .select(
                coalesce("new", "old").alias("row"), isnull("new").alias("_is_deleted")
            )
        )
        batch_changes = changes.select(
            "row.*", lit(batch_id).alias("_batch"), "_is_deleted"
        )
        self.changes.add(batch_changes, batch_id)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return (
            self.changes.read_batch(batch_id)
            .where("NOT _is_deleted")
            .select(*self.layout)
        )

    def read(
        self,
        before: float = math.inf,
        after: Column | None = None,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the table as of the last batch below ``before``; see ``AppendTable.read``."""
        df = self.changes.read(before, after, buckets)
        return df.where("NOT _is_deleted").select(*self.layout)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        partitioned = repartition_if_large(df, df.count(), *self.key)
        return partitioned.withColumn("_age", row_number).where("_age = 1").drop("_age")
