"""Revenue breakdowns by customer, month, country, hour and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    format_string,
    hour,
    isnull,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    weekday,
    when,
)

from tillsight.functions.dates import period_start
from tillsight.functions.numbers import money_or_zero, percent, ratio
from tillsight.operators.joins import lookup_join
from tillsight.operators.ordered import RunningSum, GroupTotal, with_window_measures
from tillsight.operators.rfm import segment_sizes
from tillsight.sources.scratch import materialize

HOURS_PER_WEEK = 7 * 24


def concentration(sales: DataFrame) -> DataFrame:
    """Rank all customers by spend, with cumulative percentages of customers and revenue."""
    spend = materialize(
        sales.groupBy("customer_id").agg(F.sum("total_price").alias("spent"))
    )
    ranked = with_window_measures(
        spend,
        [],
        [-col("spent"), "customer_id"],
        position=RunningSum(lit(1)),
        spent_so_far=RunningSum("spent"),
        customers=GroupTotal(lit(1)),
        revenue=GroupTotal("spent"),
    )
    return ranked.select(
        "customer_id",
        col("spent").cast("double").alias("monetary"),
        "position",
        percent("position", "customers").alias("customer_pct"),
        percent("spent_so_far", "revenue").alias("cumulative_revenue_pct"),
    )


def rollup(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, invoices and customers by month and country, with subtotals and a total.

    Line items are pre-aggregated per invoice because the cube expands each row for every grouping
    set and distinct count.
    """
    is_all_months = isnull("sale_month")
    is_all_countries = isnull("country")
    grain = (
        when(is_all_months & is_all_countries, "total")
        .when(is_all_months, "country")
        .when(is_all_countries, "month")
        .otherwise("month_country")
    )
    return (
        sales.groupBy("year", "month", "country", "invoice_no", "customer_id")
        .agg(F.sum("total_price").alias("revenue"), F.sum("quantity").alias("quantity"))
        .withColumn("sale_month", format_string("%04d-%02d", "year", "month"))
        .cube("sale_month", "country")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            count_distinct("invoice_no").alias("invoices"),
            count_distinct("customer_id").alias("customers"),
        )
        .select(
            grain.alias("grain"),
            "*",
            ratio("revenue", "invoices").alias("avg_invoice_value"),
        )
        .fillna("ALL", ["sale_month", "country"])
    )


def bridge(sales: DataFrame) -> DataFrame:
    """Build a month-over-month revenue bridge from changes in customer spend.

    revenue = previous + new + won_back + expansion - contraction - lost. ``won_back`` is spend by
    returning customers who were inactive last month; ``lost`` is last month's spend by customers
    who are inactive this month. Window partitions hold at most one row per month.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("sale_month")
    spend = col("spent")
    prev_spend = col("spent_before")
    is_retained = add_months("month_before", 1) == col("sale_month")

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount))

    movements = {
        "new": sum_if(isnull("month_before"), spend),
        "won_back": sum_if(~is_retained, spend),
        "expansion": sum_if(is_retained & (spend > prev_spend), spend - prev_spend),
        "contraction": sum_if(is_retained & (spend < prev_spend), prev_spend - spend),
        "carried": sum_if(is_retained, prev_spend),
        "revenue": F.sum(spend),
    }
    monthly = materialize(
        sales.groupBy("customer_id", period_start("invoice_date").alias("sale_month"))
        .agg(F.sum("total_price").alias("spent"))
        .withColumn("month_before", lag("sale_month").over(customer_window))
        .withColumn("spent_before", lag("spent").over(customer_window))
        .groupBy("sale_month")
        .agg(*(amount.alias(name) for name, amount in movements.items()))
    )
    months = sequence(
        F.min("sale_month"), F.max("sale_month"), expr("INTERVAL 1 MONTH")
    )
    date_spine = monthly.agg(months.alias("months")).select(
        explode("months").alias("sale_month")
    )
    prev_revenue = money_or_zero(lag("revenue").over(Window.orderBy("sale_month")))
    return (
        date_spine.join(monthly, "sale_month", "left")
        .withColumns({name: money_or_zero(name) for name in movements})
        .select(
            "sale_month",
            prev_revenue.alias("previous"),
            "new",
            "won_back",
            "expansion",
            "contraction",
            (prev_revenue - col("carried")).alias("lost"),
            "revenue",
        )
    )


def _with_segment(df: DataFrame, rfm_results: DataFrame) -> DataFrame:
    segments = rfm_results.select("customer_id", "rfm_segment")
    return lookup_join(df, segments, ["customer_id"], costly_facts=True)


def weekly_pattern(purchases: DataFrame, rfm_results: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and revenue per RFM segment for all 168 hours of the week."""
    week_hour = weekday("invoice_date") * 24 + hour("invoice_date")
    customer_totals = purchases.groupBy(
        "customer_id", week_hour.alias("week_hour")
    ).agg(count("*").alias("purchases"), F.sum("total_price").alias("revenue"))
    hour_spine = segment_sizes(rfm_results).select(
        "rfm_segment",
        explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("week_hour"),
    )
    segment_total = F.sum("purchases").over(Window.partitionBy("rfm_segment"))
    return (
        customer_totals.join(
            rfm_results.select("customer_id", "rfm_segment"), "customer_id"
        )
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(
            "rfm_segment",
            floor(col("week_hour") / 24).cast("int").alias("day_of_week"),
            (col("week_hour") % 24).alias("hour"),
        )
        .agg(
            F.sum("purchases").alias("purchases"),
            count("customer_id").alias("customers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .fillna(0, ["purchases", "revenue"])
        .withColumn("percentage", percent("purchases", segment_total))
    )


def most_frequent_descriptions(sales: DataFrame) -> DataFrame:
    """Return each product's most frequent description, breaking ties in lexicographic order."""
    most_frequent = F.min(struct(-col("count"), "description"))["description"]
    return (
        sales.groupBy("stock_code", "description")
        .count()
        .groupBy("stock_code")
        .agg(most_frequent.alias("description"))
    )


def top_products(
    sales: DataFrame, rfm_results: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each segment's ``top_n`` products by buyer count, with lift relative to all customers.

    Spark applies the top-N limit within each task before shuffling for the final ranking.
    """
    spend = sales.groupBy("customer_id", "stock_code").agg(
        F.sum("total_price").alias("revenue")
    )
    rank_window = Window.partitionBy("rfm_segment").orderBy(
        desc("buyers"), desc("revenue"), "stock_code"
    )
    top_ranked = materialize(
        _with_segment(spend, rfm_results)
        .groupBy("rfm_segment", "stock_code")
        .agg(count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "all_buyers", F.sum("buyers").over(Window.partitionBy("stock_code"))
        )
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
    )
    top_product_sales = lookup_join(
        sales, top_ranked.select("stock_code"), ["stock_code"], "semi"
    )
    segment_counts = segment_sizes(rfm_results).withColumn(
        "all_customers", F.sum("customers").over(Window.partitionBy())
    )
    lift = ratio(ratio("buyers", "customers"), ratio("all_buyers", "all_customers"))
    return (
        top_ranked.join(most_frequent_descriptions(top_product_sales), "stock_code")
        .join(segment_counts, "rfm_segment")
        .withColumn("lift", lift)
        .select(
            "rfm_segment",
            "position",
            "stock_code",
            "description",
            "buyers",
            "revenue",
            "lift",
        )
    )
