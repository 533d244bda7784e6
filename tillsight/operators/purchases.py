"""Purchase histories and the training data derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tillsight.functions.columns import union_by_name
from tillsight.functions.dates import calendar_predictors, elapsed_days
from tillsight.functions.draws import SEED, TEST_FRACTION, is_test_row
from tillsight.functions.rules import REPURCHASE_DAYS
from tillsight.operators.customers import customer_codes, get_snapshot_time
from tillsight.operators.ordered import (
    Following,
    WindowMeasure,
    Previous,
    RunningSum,
    GroupTotal,
    with_window_measures,
)
from tillsight.session import spread
from tillsight.sources.schemas import PREDICTORS, PURCHASE_KEY
from tillsight.sources.scratch import materialize

# Sentinel for days_until_next_purchase when there is no next purchase.
NO_NEXT_PURCHASE = 999

SETTLED_LABEL_SCHEMA = {
    "customer_id": "bigint",
    "invoice_date": "timestamp_ntz",
    "total_price": "double",
    "days_since_prev_purchase": "bigint",
    "will_purchase_next_month": "int",
}

_BASKET_COLUMNS = ("quantity", "total_price", "unique_products")


def purchase_events(sales: DataFrame) -> DataFrame:
    """Return one purchase per customer and timestamp, with its first invoice and basket metrics."""
    is_invoice = col("is_invoice")
    return (
        customer_codes(sales, "invoice_date")
        .groupBy(*PURCHASE_KEY)
        .agg(
            F.min(when(is_invoice, col("code"))).alias("invoice_no"),
            F.sum("total_items").alias("quantity"),
            F.sum("monetary").cast("double").alias("total_price"),
            count_if(~is_invoice).alias("unique_products"),
        )
    )


def purchase_baskets(sales: DataFrame, estimated_rows: int) -> DataFrame:
    """Compute ``purchase_events`` without invoice numbers, given the approximate sales row count.

    A purchase rarely repeats a product, so map-side aggregation barely reduces the shuffle.
    Line items are instead shuffled once by purchase key, and both aggregations run locally.
    """
    line_items = sales.select(*PURCHASE_KEY, "stock_code", "quantity", "total_price")
    partitioned = spread(line_items, estimated_rows, *PURCHASE_KEY)
    return purchase_events(partitioned.withColumn("invoice_no", lit(""))).drop(
        "invoice_no"
    )


def purchase_events_from_materialized(sales: DataFrame) -> DataFrame:
    """Compute ``purchase_events`` on a materialized table, where counts and column scans are cheap.

    Products are counted separately from the amounts, in one column-pruned shuffle. Finding the
    first invoice then sorts one row per invoice and purchase instead of one per product.
    """
    invoices = sales.groupBy(*PURCHASE_KEY, "invoice_no").agg(
        *(F.sum(name).alias(name) for name in ("quantity", "total_price"))
    )
    products = spread(
        sales.select(*PURCHASE_KEY, "stock_code"), sales.count(), *PURCHASE_KEY
    )
    counts = (
        products.distinct()
        .groupBy(*PURCHASE_KEY)
        .agg(count("*").alias("unique_products"))
    )
    return (
        union_by_name([invoices, counts])
        .groupBy(*PURCHASE_KEY)
        .agg(
            F.min("invoice_no").alias("invoice_no"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_price").cast("double").alias("total_price"),
            F.sum("unique_products").alias("unique_products"),
        )
    )


def purchase_values(sales: DataFrame) -> DataFrame:
    """Return the exact purchase total for each customer and timestamp."""
    return sales.groupBy(*PURCHASE_KEY).agg(F.sum("total_price").alias("total_price"))


def purchases_after(sales: DataFrame, start: Column) -> DataFrame:
    """Return ``purchase_values`` after ``start``, plus one row per customer for older purchases.

    That row holds the total and the latest timestamp of the purchases at or before ``start``.
    """
    recent_time = when(col("invoice_date") > start, col("invoice_date"))
    return (
        sales.groupBy("customer_id", recent_time.alias("recent_time"))
        .agg(
            F.max("invoice_date").alias("invoice_date"),
            F.sum("total_price").alias("total_price"),
        )
        .drop("recent_time")
    )


def purchase_times(sales: DataFrame) -> DataFrame:
    """Return the distinct purchase timestamps for each customer."""
    return sales.select(*PURCHASE_KEY).distinct()


def with_history_measures(purchases: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Add window measures per customer in time order; ``purchases`` should be materialized."""
    return with_window_measures(
        purchases, ["customer_id"], ["invoice_date"], **measures
    )


def with_neighbour_times(purchases: DataFrame) -> DataFrame:
    """Add the timestamps of the customer's previous and next purchases."""
    return with_history_measures(
        purchases,
        prev_purchase_date=Previous("invoice_date"),
        next_purchase_date=Following("invoice_date"),
    )


def follows_within(
    start: Column | str, end: Column | str, horizon_days: int = REPURCHASE_DAYS
) -> Column:
    """Return whether both timestamps are non-null and at most ``horizon_days`` full days apart."""
    return coalesce(elapsed_days(start, end) <= horizon_days, lit(False))


def prediction_data(
    purchases: DataFrame, horizon_days: int = REPURCHASE_DAYS, count_future: bool = True
) -> DataFrame:
    """Return each repeat purchase with previous-basket features and a repurchase label.

    ``purchase_count`` is the customer's lifetime total, so it leaks future purchases and inflates
    test metrics. With ``count_future=False`` it is a running count through the current purchase.
    ``purchases`` should be the materialized output of ``purchase_events``.
    """
    history = with_history_measures(
        purchases,
        previous=Previous(struct("invoice_date", *_BASKET_COLUMNS)),
        next_purchase_date=Following("invoice_date"),
        purchase_count=GroupTotal(lit(1)) if count_future else RunningSum(lit(1)),
    )
    days_until_next = elapsed_days("invoice_date", "next_purchase_date")
    label = follows_within("invoice_date", "next_purchase_date", horizon_days)
    return history.where("previous IS NOT NULL").select(
        *purchases.columns,
        col("previous.invoice_date").alias("prev_purchase_date"),
        elapsed_days("previous.invoice_date", "invoice_date").alias(
            "days_since_prev_purchase"
        ),
        *(
            col(f"previous.{metric}").alias(f"prev_{metric}")
            for metric in _BASKET_COLUMNS
        ),
        "purchase_count",
        *(
            value.alias(name)
            for name, value in calendar_predictors("invoice_date").items()
        ),
        "next_purchase_date",
        coalesce(days_until_next, lit(NO_NEXT_PURCHASE)).alias(
            "days_until_next_purchase"
        ),
        label.cast("int").alias("will_purchase_next_month"),
    )


def settled_labels(purchases: DataFrame, as_of: Column) -> DataFrame:
    """Label repeat purchases whose outcome is known at ``as_of``; input should be materialized."""
    is_outcome_known = isnotnull("next_purchase_date") | ~follows_within(
        "invoice_date", as_of
    )
    label = follows_within("invoice_date", "next_purchase_date")
    return (
        with_neighbour_times(purchases)
        .where(isnotnull("prev_purchase_date") & is_outcome_known)
        .select(
            *PURCHASE_KEY,
            col("total_price").cast("double"),
            elapsed_days("prev_purchase_date", "invoice_date").alias(
                "days_since_prev_purchase"
            ),
            label.cast("int").alias("will_purchase_next_month"),
        )
    )


def next_value_data(prediction_df: DataFrame) -> DataFrame:
    """Return the predictors with the next purchase value as the regression target.

    Rows without a next purchase in under 999 days are filtered out first, and the target comes
    from the next remaining row. A customer's last purchase is therefore never a target.
    """
    eligible = prediction_df.where(col("days_until_next_purchase") < NO_NEXT_PURCHASE)
    eligible = materialize(eligible.select(*PURCHASE_KEY, *PREDICTORS, "total_price"))
    return (
        with_history_measures(eligible, next_purchase_value=Following("total_price"))
        .where("next_purchase_value IS NOT NULL")
        .drop("total_price")
    )


def with_train_test_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag a deterministic, pseudo-random fraction of purchases as ``is_test``."""
    return df.withColumn("is_test", is_test_row(PURCHASE_KEY, test_fraction, seed))


def current_predictors(purchases: DataFrame) -> DataFrame:
    """Compute each customer's eight predictors, assuming a purchase at the latest sale time."""
    latest = materialize(
        purchases.groupBy("customer_id").agg(
            F.max("invoice_date").alias("last_purchase"),
            *(
                max_by(metric, "invoice_date").alias(f"prev_{metric}")
                for metric in _BASKET_COLUMNS
            ),
            count("*").alias("purchase_count"),
        )
    )
    snapshot_time = get_snapshot_time(latest, "last_purchase")
    return (
        latest.withColumn(
            "days_since_prev_purchase", elapsed_days("last_purchase", snapshot_time)
        )
        .withColumns(calendar_predictors(snapshot_time))
        .select("customer_id", *PREDICTORS)
    )
