"""The sales table, loaded incrementally in batches."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, count_if, lit

from tillsight.errors import TillsightError
from tillsight.functions.dates import period_start
from tillsight.operators import cleaning
from tillsight.operators.inspection import signature
from tillsight.sources import filesystem
from tillsight.sources.folders import unsorted_writes
from tillsight.sources.schemas import SALE_SCHEMA, to_ddl
from tillsight.sources.store import NOTE_FILE, Store

_TABLE_SCHEMA = {
    **SALE_SCHEMA,
    "received_at": "timestamp_ntz",
    "batch": "string",
    "attempt": "string",
}


def year_month_key() -> Column:
    """Return a sale's year and month as a YYYYMM integer, such as 202403."""
    return col("year") * 100 + col("month")


def _rebalance_by_month(sales: DataFrame) -> DataFrame:
    return sales.hint("rebalance", "year", "month")


def _parse_attempt_id(attempt_path: str) -> str:
    return attempt_path.rsplit("/", 1)[1]


class SalesTable:
    """Cleaned sales partitioned by year and month of sale, with a commit log of loaded batches.

    A load only appends files, under ``year=/month=/batch=/attempt=``, and commits to the log last.
    Readers prune to committed attempts, so files from an interrupted load are never visible.
    A repair is written the same way, and its log entry lists the months and attempts it replaces.
    """

    def __init__(self, store: Store, name: str = "sales") -> None:
        self.store = store
        self.path = store.path(name)
        self._ledger = f"{name}_loads"
        self._repairs = f"{name}_repairs"
        filesystem.make_folder(store.spark, self.path)

    def loaded(self) -> dict[str, str]:
        """Map each loaded batch name to its committed attempt ID."""
        entries = self.store.versions(f"{self._ledger}/*").items()
        return {
            entry.removeprefix(f"{self._ledger}/"): attempt
            for entry, attempt in entries
        }

    def content_of(self, batch: str) -> str | None:
        """Return the ``signature`` of the sales that were loaded as ``batch``."""
        return self.store.note(f"{self._ledger}/{batch}")

    def load(self, raw_lines: DataFrame, batch: str) -> bool:
        """Load the sales in ``raw_lines`` as ``batch`` and return whether anything was written.

        A resubmitted batch is skipped if its content is unchanged. If it only adds rows, it
        replaces the previous version. If it lacks previously loaded sales, it is rejected.
        """
        sales = cleaning.sales(raw_lines, "received_at")
        entry = f"{self._ledger}/{batch}"
        stored_signature = self.content_of(batch)
        if stored_signature and stored_signature == signature(sales):
            return False
        if self.store.has(entry) and not self._has_only_grown(batch, sales):
            raise TillsightError(
                f"Batch '{batch}' was loaded with other sales. Load new lines under a new name, "
                "or reconcile the table with the whole input."
            )
        with self.store.replacing(entry) as attempt_path:
            new_signature = signature(
                _rebalance_by_month(sales),
                lambda df: self._append(df, batch, attempt_path),
            )
            filesystem.write_text(
                self.store.spark, f"{attempt_path}/{NOTE_FILE}", new_signature
            )
        return True

    def replace_months(
        self,
        sales: DataFrame,
        months: list[int],
        inspect: Callable[[DataFrame], Any] | None = None,
    ) -> Any:
        """Atomically overwrite ``months`` with the matching rows of ``sales``.

        ``inspect`` is called with the newly written rows before the commit, and its result is
        returned. If it raises, the months are left unchanged.
        """
        batch = f"repair-{len(self.store.versions(f'{self._repairs}/*')) + 1}"
        repair_metadata = json.dumps({"months": months, "origins": self._origins()})
        with self.store.replacing(
            f"{self._repairs}/{batch}", repair_metadata
        ) as attempt_path:
            self._append(
                _rebalance_by_month(sales.where(year_month_key().isin(months))),
                batch,
                attempt_path,
            )
            is_new = (col("batch") == batch) & (
                col("attempt") == _parse_attempt_id(attempt_path)
            )
            return inspect(self._rows(is_new)) if inspect else None

    def read(self) -> DataFrame:
        """Read all committed batches and repairs, excluding rows superseded by a repair."""
        origin = concat_ws("/", "batch", "attempt")
        is_visible = origin.isin(self._origins())
        for repair in self._replaced():
            is_visible &= ~(
                year_month_key().isin(repair["months"]) & origin.isin(repair["origins"])
            )
        return self._rows(is_visible)

    def monthly_summary(self) -> DataFrame:
        """Return monthly totals, with counts of batches and of lines received in a later month."""
        is_late = period_start("received_at") > period_start("invoice_date")
        return (
            self.read()
            .groupBy("year", "month")
            .agg(
                count("*").alias("n_lines"),
                F.sum("quantity").alias("quantity"),
                F.sum("total_price").alias("revenue"),
                count_if(is_late).alias("late_lines"),
                count_distinct("batch").alias("n_batches"),
            )
        )

    def _rows(self, condition: Column) -> DataFrame:
        stored = self.store.spark.read.schema(to_ddl(_TABLE_SCHEMA)).parquet(self.path)
        return stored.where(condition).select(*_TABLE_SCHEMA).drop("attempt")

    def _append(
        self, rebalanced_sales: DataFrame, batch: str, attempt_path: str
    ) -> None:
        with unsorted_writes(self.store.spark):
            filesystem.make_folder(self.store.spark, attempt_path)
            origin_cols = {
                "batch": lit(batch),
                "attempt": lit(_parse_attempt_id(attempt_path)),
            }
            writer = rebalanced_sales.withColumns(origin_cols).write.partitionBy(
                "year", "month", *origin_cols
            )
            writer.parquet(self.path, mode="append")

    def _origins(self) -> list[str]:
        entries = self.store.versions(f"{{{self._ledger},{self._repairs}}}/*").items()
        return [f"{entry.rsplit('/', 1)[1]}/{attempt}" for entry, attempt in entries]

    def _replaced(self) -> list[dict[str, list]]:
        entries = self.store.versions(f"{self._repairs}/*")
        return [json.loads(self.store.note(entry)) for entry in entries]

    def _has_only_grown(self, batch: str, sales: DataFrame) -> bool:
        origin = f"{batch}/{self.loaded()[batch]}"
        if any(origin in repair["origins"] for repair in self._replaced()):
            return False
        return (
            self.read()
            .where(col("batch") == batch)
            .drop("batch")
            .exceptAll(sales)
            .isEmpty()
        )
