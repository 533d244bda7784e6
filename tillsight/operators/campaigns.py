"""Campaign planning, audience selection and ROI measurement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    when,
    zeroifnull,
)

from tillsight.functions import rules
from tillsight.functions.dates import days, shop_time
from tillsight.functions.numbers import (
    MONEY_TYPE,
    finite_or_default,
    money_label,
    money_or_zero,
    percent,
    percent_label,
    ratio,
)
from tillsight.operators.joins import as_of_join
from tillsight.operators.ordered import RunningSum, GroupTotal, with_window_measures
from tillsight.operators.purchases import with_history_measures, follows_within
from tillsight.sources.scratch import materialize

CONVERSION_SCHEMA = {
    "contact_id": "bigint",
    "campaign_id": "bigint",
    "customer_id": "bigint",
    "sent_at": "timestamp_ntz",
    "converted_at": "timestamp_ntz",
    "purchase_value": MONEY_TYPE,
}


def _cluster_size_fraction(divisor: int) -> Column:
    return floor(col("cluster_size") / divisor)


def _cost_or_default() -> Column:
    return finite_or_default(col("cost"), rules.DEFAULT_COST)


def summarise_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and the unweighted mean of its customers' average purchase."""
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        avg("avg_purchase_value").alias("avg_purchase"),
    )


def reach_bounds(clustered: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the allowed reach range per cluster and count the campaigns outside it."""
    bounds = summarise_clusters(clustered).select(
        "cluster_id",
        _cluster_size_fraction(10).alias("min_reach"),
        _cluster_size_fraction(2).alias("default_reach"),
        col("cluster_size").alias("max_reach"),
        greatest(_cluster_size_fraction(20), lit(1)).alias("reach_step"),
    )
    is_out_of_range = ~col("customers_reached").between(
        col("min_reach"), col("max_reach")
    )
    return (
        bounds.join(campaigns, "cluster_id", "left")
        .groupBy(*bounds.columns)
        .agg(
            F.count("campaign_id").alias("n_campaigns"),
            count_if(is_out_of_range).alias("out_of_range"),
        )
    )


def projected_roi(clustered: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Project each campaign's conversions, revenue, profit and ROI from its target cluster.

    Conversions are truncated in double arithmetic, so 100 customers at 29% give 28. A campaign
    whose cluster has no customers gets null projections.
    """
    reached = coalesce("customers_reached", _cluster_size_fraction(2))
    rate = finite_or_default(col("conversion_pct"), rules.DEFAULT_CONVERSION_PCT) / 100
    roi = rules.roi_percent(col("revenue"), _cost_or_default())
    return (
        campaigns.join(summarise_clusters(clustered), "cluster_id", "left")
        .withColumn("reached", when(col("cluster_size").isNotNull(), reached))
        .withColumn("conversions", (col("reached") * rate).try_cast("long"))
        .withColumn("revenue", col("conversions") * col("avg_purchase"))
        .select(
            "campaign_id",
            "cluster_id",
            zeroifnull("cluster_size").alias("cluster_size"),
            "avg_purchase",
            "reached",
            "conversions",
            "revenue",
            (col("revenue") - _cost_or_default()).alias("profit"),
            roi.alias("roi_pct"),
            when(roi > 0, "Positive").when(roi <= 0, "Negative").alias("verdict"),
        )
    )


def break_even(clustered: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare each projected campaign's break-even conversions with its planned conversions.

    Revenue, profit and ROI are formatted as labels for use in a campaign brief.
    """
    projected = projected_roi(clustered, campaigns).where("cluster_size > 0")
    needed_conversions = ceil(
        greatest(_cost_or_default(), lit(0.0)) / col("avg_purchase")
    )
    return projected.join(
        campaigns.select("campaign_id", "cost"), "campaign_id"
    ).select(
        "campaign_id",
        "cluster_id",
        "reached",
        col("conversions").alias("planned_conversions"),
        needed_conversions.alias("needed_conversions"),
        percent(needed_conversions, greatest("reached", lit(0))).alias(
            "needed_conversion_pct"
        ),
        (needed_conversions <= least("reached", "cluster_size")).alias("is_attainable"),
        money_label("revenue", commas=True).alias("revenue_label"),
        money_label("profit", commas=True).alias("profit_label"),
        percent_label("roi_pct").alias("roi_label"),
    )


def select_audience(clustered: DataFrame, propensity: DataFrame) -> DataFrame:
    """Select each cluster's top half by expected value, then spend, with unscored rows last."""
    candidates = clustered.select("customer_id", "cluster_id", "monetary").join(
        propensity.select("customer_id", "expected_value"), "customer_id", "left"
    )
    sort_keys = [
        col("expected_value").isNull(),
        -zeroifnull("expected_value"),
        -col("monetary"),
        "customer_id",
    ]
    ranked = with_window_measures(
        materialize(candidates),
        ["cluster_id"],
        sort_keys,
        position=RunningSum(lit(1)),
        cluster_size=GroupTotal(lit(1)),
    )
    return ranked.where(col("position") <= _cluster_size_fraction(2)).select(
        "customer_id", "cluster_id", "position", "expected_value", "monetary"
    )


def sent_contacts(contacts: DataFrame) -> DataFrame:
    """Filter to messages sent to a known customer. Redelivered rows are not deduplicated."""
    return contacts.where("customer_id IS NOT NULL AND sent_at IS NOT NULL")


def conversions(contacts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the time and value of the first purchase within 30 full days after each message."""
    is_in_window = follows_within("sent_at", "invoice_date")
    return (
        as_of_join(
            contacts, purchases, ["customer_id"], "sent_at", "invoice_date", "after"
        )
        .withColumn("converted_at", when(is_in_window, col("invoice_date")))
        .withColumn("purchase_value", when(is_in_window, col("total_price")))
        .select(*CONVERSION_SCHEMA)
    )


def attributed_roi(
    purchases: DataFrame, contacts: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each campaign's revenue and ROI using last-touch attribution.

    The attribution window is 30 full days. Ties on send time go to the highest ``contact_id``.
    """
    sent = sent_contacts(contacts)
    touchpoints = sent.groupBy("customer_id", "sent_at").agg(
        max_by("campaign_id", "contact_id").alias("campaign_id")
    )
    attributed = as_of_join(
        purchases, touchpoints, ["customer_id"], "invoice_date", "sent_at", "before"
    ).where(follows_within("sent_at", "invoice_date"))
    campaign_totals = (
        attributed.select("campaign_id", "customer_id", "total_price")
        .unionByName(
            sent.select("campaign_id", "customer_id"), allowMissingColumns=True
        )
        .groupBy("campaign_id", "customer_id")
        .agg(F.sum("total_price").alias("spent"))
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("reached"),
            F.count("spent").alias("converted"),
            F.sum("spent").cast("double").alias("revenue"),
        )
    )
    return (
        campaigns.join(campaign_totals, "campaign_id", "left")
        .fillna(0, ["reached", "converted", "revenue"])
        .select(
            *campaign_totals.columns,
            percent("converted", "reached").alias("measured_conversion_pct"),
            rules.roi_percent(col("revenue"), _cost_or_default()).alias("roi_pct"),
        )
    )


def spend_before_and_after(
    purchases: DataFrame, contacts: DataFrame, period_days: int = rules.REPURCHASE_DAYS
) -> DataFrame:
    """Compare recipients' spend in the periods up to and after their first message, per campaign.

    Attribution overstates campaigns sent to customers who would have bought anyway, so each
    recipient is used as their own baseline. A message counts only if both periods fall within the
    sales date range. Period spend is the difference of two running totals, which avoids a range
    join between messages and purchases. Pass a materialized ``purchase_values`` result.
    """
    date_range = purchases.agg(F.min("invoice_date"), F.max("invoice_date")).first()
    period, (min_time, max_time) = days(period_days), map(shop_time, date_range)
    boundaries = (
        sent_contacts(contacts)
        .groupBy("campaign_id", "customer_id")
        .agg(F.min("sent_at").alias("sent_at"))
        .where(col("sent_at").between(min_time + period, max_time - period))
        .withColumn("step", explode(lit([-1, 0, 1])))
        .withColumn("marked_at", col("sent_at") + period * col("step"))
        .drop("sent_at")
    )
    running_totals = with_history_measures(
        purchases, spent=RunningSum("total_price")
    ).drop("total_price")
    at_start, at_send, at_end = (
        money_or_zero(F.max(when(col("step") == step, col("spent"))))
        for step in (-1, 0, 1)
    )
    return (
        as_of_join(
            boundaries,
            running_totals,
            ["customer_id"],
            "marked_at",
            "invoice_date",
            "at_or_before",
        )
        .groupBy("campaign_id", "customer_id")
        .agg((at_send - at_start).alias("before"), (at_end - at_send).alias("after"))
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("recipients"),
            count_if(col("before") > 0).alias("buyers_before"),
            count_if(col("after") > 0).alias("buyers_after"),
            F.sum("before").alias("spend_before"),
            F.sum("after").alias("spend_after"),
        )
        .withColumn(
            "change_pct", percent(expr("spend_after - spend_before"), "spend_before")
        )
    )


def _get_experiment_members(contacts: DataFrame, holdouts: DataFrame) -> DataFrame:
    """Return the experiment ``arm`` and entry time (``since``) per campaign and customer."""
    valid_holdouts = holdouts.where("customer_id IS NOT NULL AND held_at IS NOT NULL")
    sent_at = F.min("sent_at")
    held_at = F.min("held_at")
    arm = (
        when(held_at.isNull(), "treated")
        .when(sent_at.isNull(), "control")
        .otherwise("mixed")
    )
    return (
        sent_contacts(contacts)
        .unionByName(valid_holdouts, allowMissingColumns=True)
        .groupBy("campaign_id", "customer_id")
        .agg(arm.alias("arm"), least(sent_at, held_at).alias("since"))
    )


def uplift(purchases: DataFrame, contacts: DataFrame, holdouts: DataFrame) -> DataFrame:
    """Measure each campaign's uplift in the treatment group relative to the holdout group.

    Purchases count within 30 full days of a member's first sent or withheld message, and are
    computed as the difference of two running totals. Customers in both arms are counted but
    excluded from the metrics. Pass a materialized ``purchase_values`` result.
    """
    window_end = expr("since - INTERVAL 1 MICROSECOND") + days(
        rules.REPURCHASE_DAYS + 1
    )
    boundaries = (
        _get_experiment_members(contacts, holdouts)
        .withColumn("step", explode(lit([0, 1])))
        .withColumn(
            "marked_at", when(col("step") == 1, window_end).otherwise(col("since"))
        )
    )
    running_totals = with_history_measures(
        purchases, bought=RunningSum(lit(1)), spent=RunningSum("total_price")
    )

    def window_delta(metric: str) -> Column:
        return F.sum(when(col("step") == 1, col(metric)).otherwise(-col(metric))).alias(
            metric
        )

    def count_members(arm: str, condition: Column | bool = True) -> Column:
        return count_if((col("arm") == arm) & condition)

    def arm_mean(arm: str, metric: str) -> Column:
        arm_total = F.sum(when(col("arm") == arm, col(metric)))
        return ratio(zeroifnull(arm_total.cast("double")), count_members(arm))

    def incremental_total(metric: str) -> Column:
        return count_members("treated") * (
            arm_mean("treated", metric) - arm_mean("control", metric)
        )

    buyer_counts = {
        arm: count_members(arm, col("bought") > 0) for arm in ("treated", "control")
    }
    p, q = (ratio(count, count_members(arm)) for arm, count in buyer_counts.items())
    variance = ratio(p * (1 - p), count_members("treated")) + ratio(
        q * (1 - q), count_members("control")
    )
    return (
        as_of_join(
            boundaries,
            running_totals,
            ["customer_id"],
            "marked_at",
            "invoice_date",
            "at_or_before",
        )
        .groupBy("campaign_id", "customer_id", "arm")
        .agg(window_delta("bought"), window_delta("spent"))
        .groupBy("campaign_id")
        .agg(
            *(
                count_members(arm).alias(f"n_{arm}")
                for arm in ("treated", "control", "mixed")
            ),
            *(count.alias(f"{arm}_buyers") for arm, count in buyer_counts.items()),
            (100 * (p - q)).alias("uplift_pct"),
            (100 * sqrt(variance)).alias("std_error_pct"),
            incremental_total("bought").alias("extra_purchases"),
            incremental_total("spent").alias("extra_revenue"),
        )
    )
