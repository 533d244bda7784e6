"""Personalised product recommendations based on basket co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    inline,
    isnull,
    lit,
    struct,
)

from tillsight.functions.dates import days
from tillsight.operators.baskets import Baskets, find_top_partners
from tillsight.operators.customers import get_snapshot_time
from tillsight.operators.joins import lookup_join
from tillsight.operators.ordered import RunningSum, with_window_measures
from tillsight.session import run_concurrently, spread
from tillsight.sources.scratch import materialize

RECOMMENDATIONS_PER_CUSTOMER = 10
HOLDOUT_DAYS = 90
NEIGHBOURS = 10
MIN_COOCCURRENCES = 3

# Pseudo-count of baskets without the partner; shrinks the confidence of rarely sold products.
_PRIOR_BASKETS = 10

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]


def _candidate_struct(
    code_col: str, affinity: Column | None = None, place: Column | None = None
) -> Column:
    """Build a candidate struct with a neighbour's ``affinity`` or a bestseller's rank (``place``)."""
    return struct(
        col(code_col).alias("stock_code"),
        lit(affinity).cast("double").alias("affinity"),
        lit(place).cast("long").alias("place"),
    )


def _compute_affinities(
    history: DataFrame, neighbours: int, min_together: int
) -> DataFrame:
    """Collect each product's top neighbours and their smoothed confidence into ``companions``."""
    pairs = find_top_partners(Baskets.of(history, min_together), neighbours)
    basket_count = col("together") / col("confidence")
    candidate = _candidate_struct(
        "partner_code", affinity=col("together") / (basket_count + _PRIOR_BASKETS)
    )
    return materialize(
        pairs.groupBy("stock_code").agg(collect_list(candidate).alias("companions"))
    )


def _rank_bestsellers(purchased_df: DataFrame, count: int) -> DataFrame:
    """Rank products by buyer count and group them into ``bestsellers`` by the join key ``nth``.

    A customer who bought n products needs the top ``count + n`` to find ``count`` new ones, so
    their first product joins to the top ``count + 1`` ranks and each later product to one more.
    """
    buyer_counts = materialize(purchased_df.groupBy("stock_code").count())
    ranked_df = with_window_measures(
        buyer_counts, [], [-col("count"), "stock_code"], place=RunningSum(lit(1))
    )
    join_key = greatest(col("place") - count, lit(1)).alias("nth")
    candidate = _candidate_struct("stock_code", place=col("place"))
    return materialize(
        ranked_df.groupBy(join_key).agg(collect_list(candidate).alias("bestsellers"))
    )


def recommend(
    history: DataFrame,
    count: int = RECOMMENDATIONS_PER_CUSTOMER,
    neighbours: int = NEIGHBOURS,
    min_together: int = MIN_COOCCURRENCES,
) -> DataFrame:
    """Return the top ``count`` products in ``history`` that each customer has not bought.

    Uses item-based collaborative filtering. Each purchased product adds a score, weighted by its
    purchase count, to its top ``neighbours`` products among those that share at least
    ``min_together`` baskets with it. Bestsellers fill any remaining positions.
    """
    purchase_counts = history.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        F.count("*").alias("times")
    )
    purchased_df, affinities = run_concurrently(
        history.sparkSession,
        lambda: materialize(purchase_counts),
        lambda: _compute_affinities(history, neighbours, min_together),
    )
    # Partition by customer before exploding, so the much larger candidate set is never shuffled.
    # The number of products per customer is bounded by the catalogue size.
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("stock_code")
    )
    items_df = spread(
        purchased_df, purchased_df.count() * (neighbours + 2), "customer_id"
    ).withColumn("nth", row_number)
    items_df = lookup_join(
        items_df,
        _rank_bestsellers(purchased_df, count),
        ["nth"],
        "left",
        costly_facts=True,
    )
    items_df = lookup_join(
        items_df, affinities, ["stock_code"], "left", costly_facts=True
    )
    candidates = concat(
        array(_candidate_struct("stock_code")),
        *(coalesce(name, array()) for name in ("companions", "bestsellers")),
    )
    # Sum integer millionths so scores are order-independent and ties break deterministically.
    score_micros = (col("times") * col("affinity") * 1e6).cast("long")
    # Bestsellers get negative scores so they rank below all personalised recommendations.
    fallback_score = (-F.max("place")).cast("double")
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "stock_code")
    return (
        items_df.select("customer_id", "times", inline(candidates))
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            coalesce(F.sum(score_micros) / 1e6, fallback_score).alias("score"),
            bool_or(isnull("affinity") & isnull("place")).alias("is_owned"),
        )
        .where("NOT is_owned")
        .withColumn("position", F.row_number().over(rank_window))
        .where(col("position") <= count)
        .select("customer_id", "position", "stock_code", "score")
    )


def backtest_recommendations(
    sales: DataFrame, holdout_days: int = HOLDOUT_DAYS, **recommend_kwargs: int
) -> DataFrame:
    """Hold out the last ``holdout_days`` and flag the recommendations bought in that period."""
    is_history = col("invoice_date") <= get_snapshot_time(sales, "invoice_date") - days(
        holdout_days
    )
    holdout_df = (
        sales.where(~is_history)
        .select(*_CUSTOMER_PRODUCT_KEY, lit(True).alias("bought_later"))
        .distinct()
    )
    recommendations = recommend(sales.where(is_history), **recommend_kwargs)
    return (
        recommendations.join(holdout_df, _CUSTOMER_PRODUCT_KEY, "left")
        .fillna(False, "bought_later")
        .select(*recommendations.columns, "bought_later")
    )
