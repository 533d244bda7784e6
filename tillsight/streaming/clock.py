"""Track the event-time progress of a sales stream and each batch's recomputation horizon."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from tillsight.functions.dates import days, shop_time
from tillsight.functions.rules import REPURCHASE_DAYS
from tillsight.sources.batches import AppendTable
from tillsight.sources.store import Store

_CLOCK_STATE_SCHEMA = dict.fromkeys(("previous", "latest", "horizon"), "timestamp_ntz")


def compute_horizon(event_time: Column) -> Column:
    """Return the latest timestamp whose repurchase window (30 whole days) ends before the event."""
    return event_time - days(REPURCHASE_DAYS + 1)


@dataclass(frozen=True, eq=False)
class ClockState:
    """Latest sale time before and after a batch; data up to ``horizon`` is unaffected by it."""

    previous: Column
    latest: Column
    horizon: Column


class SalesClock:
    """Tracks the latest sale timestamp across micro-batches.

    Unlike a watermark, the horizon never drops data: a very late sale just moves it further back.
    """

    def __init__(self, store: Store, name: str) -> None:
        self.readings = AppendTable(store, name, _CLOCK_STATE_SCHEMA)

    def advance(
        self, batch_df: DataFrame, start_col: str, end_col: str, batch_id: int
    ) -> ClockState:
        """Update the clock from a batch whose rows each span ``start_col`` to ``end_col``."""
        previous_state = self.readings.read_batch(batch_id - 1).select("latest")
        previous = F.max("latest")
        state = previous_state.unionByName(batch_df, allowMissingColumns=True).agg(
            previous.alias("previous"),
            greatest(previous, F.max(end_col)).alias("latest"),
            compute_horizon(least(previous, F.min(start_col))).alias("horizon"),
        )
        return ClockState(*map(shop_time, self.readings.add(state, batch_id).first()))
