"""Customer scoring by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    lit,
    percentile_approx,
    row_number,
)

from tillsight.functions import rules
from tillsight.functions.numbers import percent, percent_label
from tillsight.operators.joins import lookup_join
from tillsight.operators.quantiles import exact_quantiles
from tillsight.sources.scratch import materialize

METRICS = ("recency", "frequency", "monetary")
EDGE_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)
EDGE_NAMES = ("min_value", "q1", "median", "q3", "max_value")
EDGE_COLUMNS = {"recency": "r_edges", "frequency": "f_edges", "monetary": "m_edges"}
SCORE_COLUMNS = ("r_quartile", "f_quartile", "m_quartile", "rfm_score", "rfm_segment")


def score_with_edges(customers: DataFrame, edges: Mapping[str, Column]) -> DataFrame:
    """Add the R, F and M scores, their sum and the segment, given five bin edges per metric."""
    scores = {
        "r_quartile": rules.recency_score(col("recency"), edges["recency"]),
        "f_quartile": rules.volume_score(col("frequency"), edges["frequency"], floor=1),
        "m_quartile": rules.volume_score(col("monetary"), edges["monetary"], floor=0),
    }
    return (
        customers.withColumns(scores)
        .withColumn(
            "rfm_score", col("r_quartile") + col("f_quartile") + col("m_quartile")
        )
        .withColumn("rfm_segment", rules.rfm_segment(col("rfm_score")))
    )


def _as_literals(edges: DataFrame) -> dict[str, Column]:
    row = edges.first()
    return {m: lit(row[m] if row else None).cast("array<double>") for m in METRICS}


def with_scores(customers: DataFrame) -> DataFrame:
    """Score customers against exact global quartiles; equal values get the same score."""
    return score_with_edges(
        customers, _as_literals(exact_quantiles(customers, METRICS, EDGE_SHARES))
    )


def with_scores_within(customers: DataFrame, group_col: str) -> DataFrame:
    """Score customers against exact quartiles computed per ``group_col``."""
    edges = exact_quantiles(customers, METRICS, EDGE_SHARES, by=[group_col])
    edges = materialize(edges.drop("row_count").withColumnsRenamed(EDGE_COLUMNS))
    edge_columns = {metric: col(column) for metric, column in EDGE_COLUMNS.items()}
    scored = score_with_edges(lookup_join(customers, edges, [group_col]), edge_columns)
    return scored.drop(*EDGE_COLUMNS.values())


def with_approximate_scores(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score customers against single-pass approximate quartiles and add the bin edges used.

    The minimum and maximum are exact; a quartile's relative rank error is at most ``1 / accuracy``.
    """

    def estimate_edges(metric: str) -> Column:
        quartiles = percentile_approx(metric, list(EDGE_SHARES[1:-1]), accuracy)
        return concat(array(F.min(metric)), quartiles, array(F.max(metric))).alias(
            metric
        )

    edges = _as_literals(customers.agg(*map(estimate_edges, METRICS)))
    with_edges = customers.withColumns(
        {EDGE_COLUMNS[metric]: edges[metric] for metric in METRICS}
    )
    return score_with_edges(with_edges, edges)


def rfm_results(customers: DataFrame) -> DataFrame:
    """Build the RFM table with each customer's three metrics, scores and segment."""
    return with_scores(customers.select("customer_id", *METRICS))


def edge_report(customers: DataFrame) -> DataFrame:
    """Report each metric's five exact bin edges and whether it needs the median fallback."""
    edges = col("edges")
    return (
        exact_quantiles(customers, METRICS, EDGE_SHARES)
        .unpivot(["row_count"], list(METRICS), "metric", "edges")
        .select(
            "metric",
            col("row_count").alias("customers"),
            *(edges[index].alias(name) for index, name in enumerate(EDGE_NAMES)),
            rules.has_tied_edges(edges).alias("uses_fallback"),
        )
    )


def segment_sizes(scored: DataFrame) -> DataFrame:
    """Count customers per segment; the result has at most four rows."""
    return scored.groupBy("rfm_segment").agg(count("*").alias("customers"))


def segment_distribution(scored: DataFrame) -> DataFrame:
    """Return each segment's customer count, percentage and rank by descending size."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    rank_window = Window.orderBy(desc("customers"), "rfm_segment")
    return (
        segment_sizes(scored)
        .withColumn("percentage", percent("customers", total_customers))
        .withColumn("percentage_label", percent_label("percentage"))
        .withColumn("position", row_number().over(rank_window))
    )
