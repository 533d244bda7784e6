"""Customer retention: cohorts, rolling activity, repurchase curves and lapsed customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnull,
    lag,
    lead,
    lit,
    median,
    product,
    sequence,
    when,
)

from tillsight.functions.dates import (
    to_calendar_date,
    elapsed_days,
    calendar_months_between,
    period_start,
)
from tillsight.functions.numbers import money_or_zero, percent, ratio
from tillsight.functions.rules import REPURCHASE_DAYS
from tillsight.operators.customers import get_snapshot_time
from tillsight.operators.purchases import purchase_times, with_neighbour_times
from tillsight.session import spread
from tillsight.sources.scratch import materialize

ACTIVE_DAYS = 30
REMINDER_LEAD_DAYS = 7


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention per acquisition cohort, including months with no activity.

    Sales are first aggregated by customer and month, so the number of months bounds every window.
    """
    activity = materialize(
        sales.groupBy("customer_id", period_start("invoice_date").alias("sale_month"))
        .agg(F.sum("total_price").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "sale_month")
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "month_offset", calendar_months_between("cohort_month", "sale_month")
        )
    )
    last_month = lit(activity.agg(F.max("sale_month")).first()[0]).cast("date")
    offsets = sequence(lit(0), calendar_months_between("cohort_month", last_month))
    cohort_spine = activity.where("month_offset = 0").select(
        "cohort_month",
        explode(offsets).alias("month_offset"),
        col("active_customers").alias("cohort_size"),
    )
    window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        cohort_spine.join(activity, ["cohort_month", "month_offset"], "left")
        .fillna(0, "active_customers")
        .withColumn(
            "cumulative_per_customer",
            ratio(F.sum("revenue").over(window), "cohort_size"),
        )
        .select(
            *cohort_spine.columns,
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
            money_or_zero("revenue").alias("revenue"),
            "cumulative_per_customer",
        )
    )


def rolling_activity(sales: DataFrame) -> DataFrame:
    """Compute buyers, new customers, and 30-day active customers and revenue per calendar day.

    A customer enters the active count when they buy while inactive and exits 30 days after the
    last purchase of that active period. The exact count is a running sum of entries minus exits,
    which avoids exploding each row 30 times. Window partitions hold at most one row per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("sale_day")
    days_since_prev = datediff("sale_day", lag("sale_day").over(customer_window))
    days_until_next = datediff(lead("sale_day").over(customer_window), "sale_day")
    daily = materialize(
        sales.groupBy("customer_id", to_calendar_date("invoice_date").alias("sale_day"))
        .agg(F.sum("total_price").alias("revenue"))
        .withColumns({"since": days_since_prev, "until": days_until_next})
        .groupBy("sale_day")
        .agg(
            count("*").alias("buyers"),
            count_if(isnull("since")).alias("new_customers"),
            count_if(isnull("since") | (col("since") > ACTIVE_DAYS)).alias("entries"),
            count_if(isnull("until") | (col("until") > ACTIVE_DAYS)).alias(
                "last_visits"
            ),
            F.sum("revenue").alias("revenue"),
        )
    )
    date_spine = daily.agg(
        sequence(F.min("sale_day"), F.max("sale_day")).alias("days")
    ).select(explode("days").alias("sale_day"))
    exits = daily.select(
        date_add("sale_day", ACTIVE_DAYS).alias("sale_day"),
        col("last_visits").alias("exits"),
    )
    cumulative_window = Window.orderBy("sale_day")
    rolling_window = cumulative_window.rowsBetween(1 - ACTIVE_DAYS, Window.currentRow)
    return (
        date_spine.join(daily, "sale_day", "left")
        .join(exits, "sale_day", "left")
        .fillna(0, ["buyers", "new_customers", "entries", "exits"])
        .select(
            "sale_day",
            "buyers",
            "new_customers",
            F.sum(col("entries") - col("exits"))
            .over(cumulative_window)
            .alias("active_30d"),
            money_or_zero(F.sum("revenue").over(rolling_window)).alias("revenue_30d"),
        )
    )


def repurchase_curve(sales: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of days until the next purchase, for first and repeat purchases.

    A customer's last purchase is right-censored: it counts as at risk up to the latest sale overall.
    """
    purchases = materialize(purchase_times(sales))
    end_time = coalesce(
        "next_purchase_date", get_snapshot_time(purchases, "invoice_date")
    )
    purchase_kind = when(isnull("prev_purchase_date"), "first").otherwise("repeat")
    kind_window = Window.partitionBy("kind")
    exit_count = col("repurchased") + col("censored")
    conditional_survival = 1 - ratio("repurchased", "at_risk")
    return (
        with_neighbour_times(purchases)
        .groupBy(
            purchase_kind.alias("kind"),
            elapsed_days("invoice_date", end_time).alias("days"),
        )
        .agg(
            count("next_purchase_date").alias("repurchased"),
            count_if(isnull("next_purchase_date")).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(exit_count).over(kind_window.orderBy(desc("days")))
        )
        .withColumn(
            "survival", product(conditional_survival).over(kind_window.orderBy("days"))
        )
        .select("kind", "days", "at_risk", "repurchased", "censored", "survival")
    )


def overdue_customers(sales: DataFrame, rfm_results: DataFrame) -> DataFrame:
    """Find customers with 3+ purchases whose recency exceeds 30 days and twice their median gap.

    Gaps are whole days, so the date range bounds the distinct values held for the exact median.
    """
    purchase_intervals = (
        with_neighbour_times(materialize(purchase_times(sales)))
        .where("prev_purchase_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            (count("*") + 1).alias("purchases"),
            median(elapsed_days("prev_purchase_date", "invoice_date")).alias(
                "median_gap"
            ),
        )
        .where("purchases >= 3")
    )
    return (
        purchase_intervals.join(
            rfm_results.where(col("recency") > REPURCHASE_DAYS), "customer_id"
        )
        .where("recency > 2 * median_gap")
        .select(*purchase_intervals.columns, "recency", "monetary", "rfm_segment")
    )


def replenishments_due(
    sales: DataFrame, lead_days: int = REMINDER_LEAD_DAYS
) -> DataFrame:
    """Find each customer's regularly purchased products that are due soon or recently overdue.

    A product qualifies if bought on at least three distinct days; its cycle is the mean interval
    between them. A reminder is active from ``lead_days`` before the due date until one full cycle
    after it. ``sales`` should be materialized.
    """
    snapshot_date = to_calendar_date(get_snapshot_time(sales, "invoice_date"))
    mean_interval = ratio(datediff("last_day", "first_day"), col("days_bought") - 1)
    line_items = sales.select(
        "customer_id", "stock_code", to_calendar_date("invoice_date").alias("sale_day")
    )
    return (
        spread(line_items, sales.count(), "customer_id", "stock_code")
        .groupBy("customer_id", "stock_code")
        .agg(
            count_distinct("sale_day").alias("days_bought"),
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
        )
        .where("days_bought >= 3")
        .withColumn("cycle_days", ceil(mean_interval).cast("int"))
        .withColumn("due_day", date_add("last_day", "cycle_days"))
        .withColumn("days_overdue", datediff(snapshot_date, "due_day"))
        .where(col("days_overdue").between(-lead_days, col("cycle_days")))
        .drop("first_day")
    )
