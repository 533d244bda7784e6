"""Approximate distinct customer and invoice counts from mergeable monthly HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
    year,
)

from tillsight.functions.dates import period_start

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error near 0.8%.
SKETCH_BITS = 14


def monthly_summaries(sales: DataFrame) -> DataFrame:
    """Compute the line item count and the customer and invoice sketches per country and month."""
    return sales.groupBy(
        "country", period_start("invoice_date").alias("sale_month")
    ).agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customer_sketch"),
        hll_sketch_agg(xxhash64("invoice_no"), SKETCH_BITS).alias("invoice_sketch"),
    )


def activity_estimates(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and year-to-date distinct counts using only the monthly summaries."""
    ytd_window = Window.partitionBy("country", year("sale_month")).orderBy("sale_month")
    ytd_customer_sketch = hll_union_agg("customer_sketch").over(ytd_window)
    return summaries.select(
        "country",
        "sale_month",
        "n_lines",
        hll_sketch_estimate("customer_sketch").alias("customers"),
        hll_sketch_estimate("invoice_sketch").alias("invoices"),
        hll_sketch_estimate(ytd_customer_sketch).alias("customers_ytd"),
    )
