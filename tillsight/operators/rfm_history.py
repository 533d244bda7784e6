"""RFM segment history: point-in-time scores, segment transitions and SCD Type 2 upserts.

Windows run over one customer's months or quarters, so the number of periods bounds their size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    least,
    lit,
    make_ym_interval,
    row_number,
    sequence,
)

from tillsight.functions.dates import elapsed_days, period_start
from tillsight.functions.numbers import percent
from tillsight.operators import rfm
from tillsight.operators.customers import get_snapshot_time
from tillsight.operators.joins import lookup_join
from tillsight.sources.scratch import materialize

PERIOD_MONTHS = {"month": 1, "quarter": 3}

HISTORY_SCHEMA = {
    "customer_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
    "rfm_segment": "string",
    "is_current": "boolean",
}


def _running_totals(sales: DataFrame, period: str) -> DataFrame:
    """Compute each customer's cumulative totals at the end of every period with a purchase."""
    period_end = add_months(period_start("invoice_date", period), PERIOD_MONTHS[period])
    invoice_window = Window.partitionBy("customer_id", "invoice_no").orderBy(
        "known_from"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("known_from")
    return (
        sales.groupBy("customer_id", "invoice_no", period_end.alias("known_from"))
        .agg(
            F.max("invoice_date").alias("last_sale"),
            F.sum("total_price").alias("amount"),
        )
        .withColumn("is_new_invoice", row_number().over(invoice_window) == 1)
        .groupBy("customer_id", "known_from")
        .agg(
            F.max("last_sale").alias("last_sale"),
            count_if("is_new_invoice").alias("invoices"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "customer_id",
            "known_from",
            lead("known_from").over(customer_window).alias("outdated_from"),
            "last_sale",
            F.sum("invoices").over(customer_window).alias("frequency"),
            F.sum("amount").over(customer_window).cast("double").alias("monetary"),
        )
    )


def segments_at_cutoffs(
    sales: DataFrame, period: str, after: date | None = None
) -> DataFrame:
    """Compute customer segments at the start of each ``month`` or ``quarter`` up to the last sale.

    Each cutoff uses only earlier sales and has its own snapshot time and quartiles, but ``sales``
    is scanned only once. Pass ``after`` to skip cutoffs that were already scored.
    """
    totals = materialize(_running_totals(sales, period))
    last_cutoff = period_start(get_snapshot_time(totals, "last_sale"), period)
    valid_through = least(date_sub("outdated_from", 1), last_cutoff)
    step = make_ym_interval(months=lit(PERIOD_MONTHS[period]))
    as_of_totals = totals.where(col("known_from") <= last_cutoff).withColumn(
        "cutoff", explode(sequence("known_from", valid_through, step))
    )
    if after is not None:
        as_of_totals = as_of_totals.where(col("cutoff") > after)
    snapshots = materialize(
        as_of_totals.groupBy("cutoff").agg(F.max("last_sale").alias("snapshot"))
    )
    features = lookup_join(as_of_totals, snapshots, ["cutoff"]).withColumn(
        "recency", elapsed_days("last_sale", "snapshot")
    )
    return rfm.with_scores_within(features, "cutoff").select(
        "customer_id", "cutoff", "rfm_segment"
    )


def count_segment_transitions(segments: DataFrame) -> DataFrame:
    """Count segment transitions between consecutive cutoffs; new customers start from ``New``."""
    prev_segment = lag("rfm_segment", 1, "New").over(
        Window.partitionBy("customer_id").orderBy("cutoff")
    )
    source_window = Window.partitionBy("cutoff", "from_segment")
    return (
        segments.withColumn("from_segment", prev_segment)
        .groupBy("cutoff", "from_segment", col("rfm_segment").alias("to_segment"))
        .agg(count("*").alias("customers"))
        .withColumn(
            "percentage", percent("customers", F.sum("customers").over(source_window))
        )
    )


def build_history_upserts(history: DataFrame, segments: DataFrame) -> DataFrame:
    """Build the SCD Type 2 rows to upsert for the segments of one or more newer cutoffs.

    A segment change closes the customer's current row and opens a new one. Customers whose
    segment is unchanged produce no rows.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    current = history.where("is_current").select(
        "customer_id", "valid_from", "rfm_segment", lit(True).alias("is_stored")
    )
    incoming = segments.select(
        "customer_id",
        col("cutoff").alias("valid_from"),
        "rfm_segment",
        lit(False).alias("is_stored"),
    )
    return (
        current.unionByName(incoming)
        .withColumn("before", lag("rfm_segment").over(customer_window))
        .where(~col("rfm_segment").eqNullSafe(col("before")))
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .withColumn("is_current", col("valid_to").isNull())
        .where("NOT (is_stored AND is_current)")
        .select(*HISTORY_SCHEMA)
    )
