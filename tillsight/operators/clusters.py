"""Summary statistics and profiles for customer clusters.

Customers are aggregated to one row per cluster first, so unpartitioned windows only run over a
few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    greatest,
    inline,
    least,
    lit,
    percentile,
    struct,
)

from tillsight.errors import TillsightError
from tillsight.functions import rules
from tillsight.functions.numbers import (
    money_label,
    format_number_label,
    percent,
    percent_label,
    ratio,
)
from tillsight.sources.schemas import FEATURES


def compute_statistics(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's feature means, customer count and percentage of all customers."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    return (
        clustered.groupBy("cluster_id")
        .agg(
            *(avg(name).alias(name) for name in FEATURES), count("*").alias("customers")
        )
        .withColumn("percentage", percent("customers", total_customers))
    )


def _tier_among_clusters(mean_col: str, *labels: str) -> Column:
    quartiles = percentile(mean_col, [0.25, 0.75]).over(Window.partitionBy())
    return rules.assign_tier(col(mean_col), quartiles, *labels)


def build_profiles(cluster_statistics: DataFrame) -> DataFrame:
    """Build tier labels and a description for each cluster by comparing means across clusters."""
    template = "%s customers with %s purchase frequency and %s spending"
    return cluster_statistics.select(
        "cluster_id",
        col("customers").alias("size"),
        percent_label("percentage").alias("percentage"),
        _tier_among_clusters("frequency", "Low", "Medium", "High").alias("frequency"),
        _tier_among_clusters("monetary", "Low", "Medium", "High").alias("spending"),
        _tier_among_clusters("recency", "Recent", "Moderate", "Inactive").alias(
            "recency"
        ),
        money_label("avg_purchase_value").alias("avg_purchase_value"),
    ).withColumn(
        "description", format_string(template, "recency", "frequency", "spending")
    )


def compare_clusters(
    clustered: DataFrame, metrics: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each cluster's mean per metric, both raw and min-max scaled over all customers."""
    if unknown := [metric for metric in metrics if metric not in FEATURES]:
        raise TillsightError(
            f"Unknown metrics {unknown}; choose from {', '.join(FEATURES)}."
        )
    summaries = (
        struct(
            lit(metric).alias("metric"),
            avg(metric).alias("mean_value"),
            F.min(metric).cast("double").alias("lowest"),
            F.max(metric).cast("double").alias("highest"),
        )
        for metric in metrics
    )
    metric_window = Window.partitionBy("metric")
    global_min = F.min("lowest").over(metric_window)
    global_max = F.max("highest").over(metric_window)
    # Clamp the mean: floating-point error can push the mean of equal values outside their range.
    clamped_mean = least(greatest("mean_value", "lowest"), col("highest"))
    return (
        clustered.groupBy("cluster_id")
        .agg(array(*summaries).alias("summaries"))
        .select("cluster_id", inline("summaries"))
        .withColumn(
            "normalized", ratio(clamped_mean - global_min, global_max - global_min)
        )
        .drop("lowest", "highest")
    )


def segment_mix(customers: DataFrame) -> DataFrame:
    """Return the percentage of each RFM segment within each cluster, or 0 if it is absent."""
    shares = (
        percent(count_if(col("rfm_segment") == segment), count("*")).alias(
            f"{segment.lower().replace(' ', '_')}_pct"
        )
        for segment in rules.RFM_SEGMENTS
    )
    return customers.groupBy("cluster_id").agg(count("*").alias("customers"), *shares)


def overview(clustered: DataFrame) -> DataFrame:
    """Return summary metrics for the customer base as numbers and formatted labels."""
    return clustered.agg(
        count("*").alias("customers"),
        count_distinct("cluster_id").alias("clusters"),
        avg("monetary").alias("avg_customer_value"),
        avg("frequency").alias("avg_frequency"),
    ).withColumns(
        {
            "customers_label": format_number_label("customers", 0, commas=True),
            "value_label": money_label("avg_customer_value"),
            "frequency_label": format_number_label("avg_frequency", 1),
        }
    )
