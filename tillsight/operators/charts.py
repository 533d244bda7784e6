"""Dashboard chart data in long format, with one row per chart, series and item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat, lit, row_number

from tillsight.functions import rules
from tillsight.functions.columns import as_column, union_by_name
from tillsight.operators import clusters, rfm

TOP_FACTORS = 10


def top_factors(importances: DataFrame, top_n: int = TOP_FACTORS) -> DataFrame:
    """Return the repurchase classifier's most important features."""
    return importances.where(col("position") <= top_n)


def build_chart_data(
    customers: DataFrame, importances: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Build the data for all charts from customers with features, cluster and RFM segment.

    Clusters are compared on ``metrics`` in the given order. If it is empty, that chart is omitted.
    """
    overall_series = lit("all")
    cluster_series = concat(lit("Cluster "), col("cluster_id").cast("string"))
    factors = top_factors(importances)
    charts = [
        _to_chart_rows(
            "segments",
            rfm.segment_distribution(customers),
            overall_series,
            "rfm_segment",
            "customers",
        ),
        _to_chart_rows(
            "top_factors", factors, overall_series, "feature", lit(None), "importance"
        ),
        _to_chart_rows(
            "segment_mix",
            _segment_shares(customers),
            cluster_series,
            "rfm_segment",
            "share",
        ),
    ]
    if metrics := list(dict.fromkeys(metrics)):
        position = array_position(lit(metrics), col("metric"))
        comparison = clusters.compare_clusters(customers, metrics).withColumn(
            "position", position
        )
        charts.append(
            _to_chart_rows(
                "comparison", comparison, cluster_series, "metric", "normalized"
            )
        )
    return union_by_name(charts)


def _to_chart_rows(
    name: str,
    df: DataFrame,
    series: Column,
    item_col: str,
    value: Column | str,
    *extra_cols: str,
) -> DataFrame:
    return df.select(
        lit(name).alias("chart"),
        series.alias("series"),
        col(item_col).alias("item"),
        col("position").cast("int"),
        as_column(value).cast("double").alias("value"),
        *extra_cols,
    )


def _segment_shares(customers: DataFrame) -> DataFrame:
    """Return each segment's ``share`` per cluster, ranked by name, omitting unused segments."""
    mix = (
        clusters.segment_mix(customers)
        .drop("customers")
        .toDF("cluster_id", *rules.RFM_SEGMENTS)
    )
    cluster_window = Window.partitionBy("cluster_id").orderBy("rfm_segment")
    return (
        mix.unpivot("cluster_id", None, "rfm_segment", "share")
        .withColumn("largest", F.max("share").over(Window.partitionBy("rfm_segment")))
        .where("largest > 0")
        .withColumn("position", row_number().over(cluster_window))
    )
