"""Jobs that report on retention, revenue and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import (
    cancellations,
    cleaning,
    customers,
    purchases,
    retention,
    revenue,
    rfm,
    sketches,
)
from tillsight.plans.inputs import Inputs
from tillsight.sources.store import Store


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and spend for each monthly cohort of new customers.

    Comparing cohorts at the same age shows whether newer customers perform better or worse than
    older ones. Months without sales are zero-filled.
    """
    return retention.cohort_retention(Inputs(spark, data_dir).sales())


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, new and 30-day active customers for every calendar day.

    A customer is active on the day of a sale and for the following 29 days.
    """
    return retention.rolling_activity(Inputs(spark, data_dir).sales())


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate customers and invoices per country, month and year to date from stored sketches.

    Distinct counts are not additive across months, but their sketches can be merged, so longer
    periods do not require rescanning the sales. The typical error is under 1%.
    """
    summaries = sketches.monthly_summaries(Inputs(spark, data_dir).sales())
    return sketches.activity_estimates(
        Store(spark, out_dir).write("monthly_summaries", summaries)
    )


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time-to-repurchase survival curve, treating last purchases as right-censored.

    ``survival`` is the share with no repurchase after a given number of days, for first and repeat
    purchases. Where the curve flattens, customers rarely return unprompted and a reminder may help.
    """
    return retention.repurchase_curve(Inputs(spark, data_dir).sales())


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List regular customers who have been inactive for much longer than is usual for them.

    These are the targets for a win-back campaign: customers with at least three purchases whose
    inactivity exceeds both 30 days and twice their median purchase interval.
    """
    invoices = customers.invoice_totals(Inputs(spark, data_dir).sales())
    return retention.overdue_customers(
        invoices, rfm.rfm_results(customers.rfm_features(invoices))
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and report their cumulative share of revenue.

    This shows, for example, the share of revenue generated by the top 20% of customers.
    """
    return revenue.concentration(Inputs(spark, data_dir).sales())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, invoices and customers by month and country, with subtotals and a total.

    ``grain`` is the aggregation level of a row. Invoices and customers are distinct counts, so
    unlike revenue they are not additive across rows.
    """
    return revenue.rollup(Inputs(spark, data_dir).sales())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue change into new, reactivation, expansion, contraction and churn.

    Flat revenue can hide heavy churn offset by new customers, which this breakdown reveals.
    """
    return revenue.bridge(Inputs(spark, data_dir).sales())


def weekday_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each RFM segment's purchases by weekday and hour, for scheduling campaign messages.

    Every segment has all 168 hours, so the result can be plotted directly as a heat map.
    """
    invoices = customers.invoice_totals(Inputs(spark, data_dir).sales())
    segments = rfm.rfm_results(customers.rfm_features(invoices))
    return revenue.weekly_pattern(purchases.purchase_values(invoices), segments)


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the sale that it most likely reverses.

    The match is the customer's latest sale of the product as of the cancellation. Cancellations
    with a negative quantity, which cleaning drops, are included.
    """
    lines = Inputs(spark, data_dir).table("invoice_lines")
    return cancellations.match_to_sales(
        cleaning.cancellations(lines), cleaning.sales(lines)
    )


def customer_net_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend net of cancellations, to identify overstated values.

    RFM scores include a large order even if it was cancelled minutes later; this report shows
    which customers are affected.
    """
    lines = Inputs(spark, data_dir).table("invoice_lines")
    return cancellations.net_value(cleaning.sales_and_cancellations(lines))
