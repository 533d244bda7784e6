"""Sessionize each customer's sales into active periods (spells) with no gap over 30 days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, floor, unix_date

from tillsight.functions.dates import to_calendar_date
from tillsight.functions.numbers import MONEY_TYPE
from tillsight.functions.rules import REPURCHASE_DAYS
from tillsight.operators.purchases import follows_within

SPELL_SCHEMA = {
    "customer_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "n_lines": "bigint",
    "revenue": MONEY_TYPE,
    "is_lapsed": "boolean",
}
SPELL_KEY = ("customer_id", "started_at", "ended_at")


def build_partial_spells(sales: DataFrame) -> DataFrame:
    """Pre-aggregate each customer's sales into partial spells using fixed 31-day buckets.

    No gap within a bucket is long enough to end a spell, so even the most active customer is
    reduced to about twelve rows per year before any sorting is needed.
    """
    date_bucket = floor(
        unix_date(to_calendar_date("invoice_date")) / (REPURCHASE_DAYS + 1)
    )
    return (
        sales.groupBy("customer_id", date_bucket.alias("stretch"))
        .agg(
            F.min("invoice_date").alias("started_at"),
            F.max("invoice_date").alias("ended_at"),
            count("*").alias("n_lines"),
            F.sum("total_price").alias("revenue"),
        )
        .drop("stretch")
    )


def is_lapsed(as_of: Column) -> Column:
    """Return whether a spell ended too long before ``as_of`` for a new sale to extend it."""
    return ~follows_within("ended_at", as_of)


def merge(partial_spells: DataFrame, as_of: Column) -> DataFrame:
    """Merge partial and existing spells that overlap or are at most 30 days apart."""
    window = Window.partitionBy("customer_id").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_spells.withColumn(
            "is_start", ~follows_within(prev_max_end, "started_at")
        )
        .withColumn("spell", count_if("is_start").over(window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("is_lapsed", is_lapsed(as_of))
        .select(*SPELL_SCHEMA)
    )
