"""Streaming aggregation of daily revenue by country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from tillsight.functions.dates import to_calendar_date, days
from tillsight.functions.numbers import MONEY_TYPE, money_or_zero
from tillsight.operators import cleaning
from tillsight.sources.batches import AppendTable, KeyedTable
from tillsight.sources.schemas import SALE_SCHEMA
from tillsight.sources.store import Store
from tillsight.streaming.job import Flow, StreamJob

LATE_AFTER_DAYS = 7

_TOTALS_SCHEMA = {
    "sale_day": "date",
    "country": "string",
    "n_lines": "bigint",
    "quantity": "bigint",
    "revenue": MONEY_TYPE,
    "late_lines": "bigint",
    "late_revenue": MONEY_TYPE,
}


class DailyRevenue(StreamJob):
    """Maintains daily totals by country, tracking sales that arrive over a week late separately.

    Lateness is computed from each row's own timestamps. A watermark would make it depend on
    micro-batch boundaries and would drop late rows instead of reporting them; the state is one row
    per day and country either way.
    """

    inputs = ("invoice_lines",)

    def __init__(self, store: Store) -> None:
        super().__init__(store)
        self.totals = KeyedTable(
            store, "daily_revenue", _TOTALS_SCHEMA, ["sale_day", "country"]
        )
        self.late_sales = AppendTable(
            store, "late_sales", {**SALE_SCHEMA, "received_at": "timestamp_ntz"}
        )

    def flows(self, lines: DataFrame) -> list[Flow]:
        sales = cleaning.sales(lines, "received_at")
        is_late = col("received_at") > col("invoice_date") + days(LATE_AFTER_DAYS)
        totals = sales.groupBy(
            to_calendar_date("invoice_date").alias("sale_day"), "country"
        ).agg(
            count_if(~is_late).alias("n_lines"),
            zeroifnull(F.sum(when(~is_late, col("quantity")))).alias("quantity"),
            money_or_zero(F.sum(when(~is_late, col("total_price")))).alias("revenue"),
            count_if(is_late).alias("late_lines"),
            money_or_zero(F.sum(when(is_late, col("total_price")))).alias(
                "late_revenue"
            ),
        )
        return [
            Flow("daily_revenue", totals, self.totals.upsert, "update"),
            Flow("late_sales", sales.where(is_late), self.late_sales.add),
        ]

    def result(self) -> DataFrame:
        return self.totals.read()
