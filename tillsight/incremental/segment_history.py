"""SCD Type 2 history of each customer's RFM segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillsight.operators.rfm_history import HISTORY_SCHEMA, build_history_upserts
from tillsight.sources.batches import KeyedTable
from tillsight.sources.store import Store


class SegmentHistory:
    """History table with one row per customer and run of consecutive cutoffs in one segment."""

    def __init__(self, store: Store) -> None:
        self.table = KeyedTable(
            store, "segment_history", HISTORY_SCHEMA, ["customer_id", "valid_from"]
        )

    def merged_through(self) -> date | None:
        """Return the latest merged cutoff, or ``None`` if nothing has been merged."""
        return max(map(date.fromordinal, self.table.batches()), default=None)

    def merge(self, segments: DataFrame) -> None:
        """Merge segments in cutoff order, skipping cutoffs at or before the latest merged one."""
        if (merged_through := self.merged_through()) is not None:
            segments = segments.where(col("cutoff") > merged_through)
        latest_cutoff = segments.agg(F.max("cutoff")).first()[0]
        if latest_cutoff is not None:
            self.table.upsert(
                build_history_upserts(self.table.read(), segments),
                latest_cutoff.toordinal(),
            )

    def read(self) -> DataFrame:
        """Read the full segment history."""
        return self.table.read()
