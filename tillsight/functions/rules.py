"""Business rules for RFM scores, cluster tiers, marketing strategies, propensity bands and ROI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, coalesce, lit, size, when

# Minimum total score for each RFM segment, in descending order.
RFM_SEGMENTS = {
    "Champions": 9,
    "Loyal Customers": 7,
    "Potential Loyalists": 5,
    "At Risk": 3,
}

# The next purchase counts as a repurchase if it occurs within this many full days.
REPURCHASE_DAYS = 30

# Inclusive lower bounds of the Moderate and High propensity bands.
MODERATE_PROPENSITY_THRESHOLD = 0.3
HIGH_PROPENSITY_THRESHOLD = 0.7

# Strategy names used to look up playbook actions: five for clusters, three for propensity bands.
HIGH_VALUE_ACTIVE = "High-Value Active Customers"
NEW_OR_LOW_SPEND = "New or Low-Spend Customers"
CHURNING_HIGH_VALUE = "Churning High-Value Customers"
LAPSED = "Lapsed Customers"
MODERATE_VALUE = "Moderate Value/Engagement Customers"
BAND_STRATEGIES = {"Low": "Re-engagement", "Moderate": "Nurturing", "High": "Upsell"}
STRATEGIES = (
    HIGH_VALUE_ACTIVE,
    NEW_OR_LOW_SPEND,
    CHURNING_HIGH_VALUE,
    LAPSED,
    MODERATE_VALUE,
    *BAND_STRATEGIES.values(),
)

# Defaults for campaign plans that omit the cost or conversion rate.
DEFAULT_COST = 5000.0
DEFAULT_CONVERSION_PCT = 5.0


def has_tied_edges(edges: Column) -> Column:
    """Check for duplicates among the five quartile edges, which make the bins ambiguous."""
    return size(array_distinct(edges)) < 5


def _quartile(value: Column, edges: Column) -> Column:
    return (
        when(value <= edges[1], 1)
        .when(value <= edges[2], 2)
        .when(value <= edges[3], 3)
        .otherwise(4)
    )


def recency_score(recency: Column, edges: Column) -> Column:
    """Score recency by quartile, from 4 (most recent) to 1 (least recent).

    If quartile edges are tied, fall back to median-based thresholds.
    """
    median = edges[2]
    fallback_score = (
        when(recency <= median / 2, 4)
        .when(recency <= median, 3)
        .when(recency <= median * 2, 2)
        .otherwise(1)
    )
    return when(has_tied_edges(edges), fallback_score).otherwise(
        5 - _quartile(recency, edges)
    )


def volume_score(value: Column, edges: Column, floor: int) -> Column:
    """Score a frequency or monetary value by quartile, from 1 (lowest) to 4 (highest).

    If quartile edges are tied, fall back to median-based thresholds. In that case, only values
    up to ``floor`` (one invoice or zero spend) score 1.
    """
    median = edges[2]
    fallback_score = (
        when(value > median * 2, 4)
        .when(value > median, 3)
        .when(value > floor, 2)
        .otherwise(1)
    )
    return when(has_tied_edges(edges), fallback_score).otherwise(
        _quartile(value, edges)
    )


def rfm_segment(score: Column) -> Column:
    """Map a total RFM score (3 to 12) to its segment name."""
    return coalesce(
        *(when(score >= min_score, name) for name, min_score in RFM_SEGMENTS.items())
    )


def assign_tier(
    value: Column, quartiles: Column, below: str, between: str, above: str
) -> Column:
    """Label a value as below, within or above the interquartile range (bounds inclusive)."""
    return (
        when(value < quartiles[0], below)
        .when(value > quartiles[1], above)
        .otherwise(between)
    )


def cluster_strategy(description: Column) -> Column:
    """Map a cluster's profile description to a marketing strategy.

    ``High`` and ``Low`` match either frequency or spending, so a recent cluster with high
    frequency but low spending is still treated as high-value.
    """
    recent, inactive, high, low = map(
        description.contains, ("Recent", "Inactive", "High", "Low")
    )
    return (
        when(recent & high, HIGH_VALUE_ACTIVE)
        .when(recent & low, NEW_OR_LOW_SPEND)
        .when(inactive & high, CHURNING_HIGH_VALUE)
        .when(inactive, LAPSED)
        .otherwise(MODERATE_VALUE)
    )


def is_probability(value: Column) -> Column:
    """Check whether a served score is in [0, 1], returning false for null input."""
    return coalesce(value.between(0, 1), lit(False))


def _map_propensity_band(
    probability: Column, low: str, moderate: str, high: str
) -> Column:
    return (
        when(probability < MODERATE_PROPENSITY_THRESHOLD, low)
        .when(probability < HIGH_PROPENSITY_THRESHOLD, moderate)
        .when(probability >= HIGH_PROPENSITY_THRESHOLD, high)
    )


def propensity_band(probability: Column) -> Column:
    """Bucket a probability into ``Low``, ``Moderate`` or ``High``, preserving nulls."""
    return _map_propensity_band(probability, *BAND_STRATEGIES)


def propensity_strategy(probability: Column) -> Column:
    """Map a probability to the marketing strategy for its propensity band, preserving nulls."""
    return _map_propensity_band(probability, *BAND_STRATEGIES.values())


def roi_percent(revenue: Column, cost: Column) -> Column:
    """Return profit as a percentage of cost, or 0 for a zero-cost campaign."""
    return when(cost > 0, (revenue - cost) / cost * 100).when(revenue.isNotNull(), 0.0)
