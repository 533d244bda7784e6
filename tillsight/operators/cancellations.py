"""Matching cancellations to sales and computing net customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tillsight.functions.dates import elapsed_days
from tillsight.functions.numbers import MONEY_TYPE, money_or_zero, percent
from tillsight.operators.joins import as_of_join, lookup_join
from tillsight.sources.scratch import materialize

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]


def match_to_sales(cancellations: DataFrame, sales: DataFrame) -> DataFrame:
    """Match each cancellation to the customer's latest sale of that product at or before it.

    Several cancellations may match the same sale. A semi join drops sales with no matching
    cancellation key before the as-of join sorts both sides by time.
    """
    cancelled = materialize(
        cancellations.groupBy("invoice_no", *_CUSTOMER_PRODUCT_KEY, "invoice_date").agg(
            F.sum("quantity").alias("cancelled_quantity")
        )
    )
    candidate_sales = lookup_join(
        sales.select(*_CUSTOMER_PRODUCT_KEY, "invoice_date", "quantity"),
        cancelled.select(*_CUSTOMER_PRODUCT_KEY).distinct(),
        _CUSTOMER_PRODUCT_KEY,
        "semi",
    )
    sold = candidate_sales.groupBy(
        *_CUSTOMER_PRODUCT_KEY, col("invoice_date").alias("sold_at")
    ).agg(F.sum("quantity").alias("sold_quantity"))
    matched = as_of_join(
        cancelled,
        sold,
        _CUSTOMER_PRODUCT_KEY,
        "invoice_date",
        "sold_at",
        "at_or_before",
    )
    return matched.withColumn(
        "days_after_sale", elapsed_days("sold_at", "invoice_date")
    )


def net_value(sales_and_cancellations: DataFrame) -> DataFrame:
    """Compute each customer's gross and net spend, deducting unmatched cancellations too."""
    is_cancelled = col("is_return") == 1
    amount = col("total_price")
    return (
        sales_and_cancellations.groupBy("customer_id")
        .agg(
            money_or_zero(F.sum(when(~is_cancelled, amount))).alias("gross_value"),
            money_or_zero(F.sum(when(is_cancelled, amount))).alias("cancelled_value"),
            count_distinct(when(is_cancelled, col("invoice_no"))).alias(
                "cancelled_invoices"
            ),
        )
        .withColumn(
            "net_value", (col("gross_value") - col("cancelled_value")).cast(MONEY_TYPE)
        )
        .withColumn("cancelled_pct", percent("cancelled_value", "gross_value"))
    )
