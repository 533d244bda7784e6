"""Classification of raw invoice lines as sales, returns, cancellations or invalid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    hour,
    month,
    weekday,
    when,
    year,
)

from tillsight.functions.columns import all_not_null
from tillsight.functions.dates import period_start
from tillsight.functions.numbers import line_total, money_or_zero, percent
from tillsight.sources.schemas import INVOICE_LINE_SCHEMA


def _is_cancellation() -> Column:
    return col("invoice_no").startswith("C")


def classify_line() -> Column:
    """Return a raw line's cleaning outcome: ``sale``, ``return`` or a rejection reason."""
    return (
        when(col("customer_id").isNull(), "no_customer")
        .when(~all_not_null(INVOICE_LINE_SCHEMA), "incomplete")
        .when(col("quantity") <= 0, "bad_quantity")
        .when(col("unit_price") <= 0, "bad_price")
        .when(_is_cancellation(), "return")
        .otherwise("sale")
    )


def sales_and_returns(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``sales`` and ``returns`` in a single scan, distinguished by ``is_return``."""
    is_valid = (
        all_not_null(INVOICE_LINE_SCHEMA)
        & (col("quantity") > 0)
        & (col("unit_price") > 0)
    )
    return lines.where(is_valid).select(
        *INVOICE_LINE_SCHEMA,
        year("invoice_date").alias("year"),
        month("invoice_date").alias("month"),
        dayofmonth("invoice_date").alias("day"),
        weekday("invoice_date").alias("day_of_week"),
        hour("invoice_date").alias("hour"),
        line_total().alias("total_price"),
        _is_cancellation().cast("int").alias("is_return"),
        *extra_cols,
    )


def sales(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return complete lines with positive quantity and price that are not on a ``C`` invoice.

    Adds calendar fields and the line total, and passes ``extra_cols`` through. Duplicate lines
    are legitimate and are kept. Strings are not trimmed or case-normalized.
    """
    return sales_and_returns(lines.where(~_is_cancellation()), *extra_cols)


def returns(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``C`` invoice lines that pass the same filters as sales, with the same schema.

    Most cancellations have a negative quantity and are dropped; ``cancellations`` includes them.
    """
    return sales_and_returns(lines.where(_is_cancellation()), *extra_cols)


def cancellations(lines: DataFrame) -> DataFrame:
    """Return complete ``C`` invoice lines with a positive price, using absolute quantities."""
    return returns(lines.withColumn("quantity", F.abs("quantity")))


def sales_and_cancellations(lines: DataFrame) -> DataFrame:
    """Return ``sales`` and ``cancellations`` in a single scan, distinguished by ``is_return``."""
    quantity = when(_is_cancellation(), F.abs("quantity")).otherwise(col("quantity"))
    return sales_and_returns(lines.withColumn("quantity", quantity))


def audit(lines: DataFrame) -> DataFrame:
    """Report the line count, percentage and signed amount per upload month and cleaning outcome."""
    month_window = Window.partitionBy("received_month")
    return (
        lines.groupBy(
            period_start("received_at").alias("received_month"),
            classify_line().alias("outcome"),
        )
        .agg(
            count("*").alias("n_lines"),
            money_or_zero(F.sum(line_total())).alias("amount"),
        )
        .withColumn(
            "percentage", percent("n_lines", F.sum("n_lines").over(month_window))
        )
        .select("received_month", "outcome", "n_lines", "percentage", "amount")
    )
