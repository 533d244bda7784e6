"""Forecast each customer's spend over the coming year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, least, log, when

from tillsight.functions.dates import days, elapsed_days
from tillsight.functions.draws import is_test_row
from tillsight.functions.numbers import money_or_zero
from tillsight.models import trees
from tillsight.operators.customers import get_snapshot_time
from tillsight.sources.scratch import materialize

HORIZON_DAYS = 365

_NUM_TREES = 50
_MAX_DEPTH = 7
_PREDICTORS = (
    "recency",
    "tenure",
    "purchases",
    "purchases_last_quarter",
    "purchases_last_year",
    "usual_basket",
)


def _build_features_and_targets(purchases: DataFrame, cutoff: Column) -> DataFrame:
    """Build features up to ``cutoff`` and targets after it for each customer seen by then."""
    is_past = col("invoice_date") <= cutoff
    age_days = when(is_past, elapsed_days("invoice_date", cutoff))
    past_value = when(is_past, col("total_price"))
    future_value = when(~is_past, col("total_price"))
    past_spend = F.sum(past_value).cast("double")
    # One mistyped quantity can inflate a mean a thousandfold but barely affects the geometric mean.
    typical_order_value = least(
        past_spend / count(age_days), 2 * exp(avg(log(past_value)))
    )
    return (
        purchases.groupBy("customer_id")
        .agg(
            past_spend.alias("past_spend"),
            money_or_zero(F.sum(future_value)).cast("double").alias("actual_spend"),
            count(future_value).alias("later_purchases"),
            F.min(age_days).alias("recency"),
            F.max(age_days).alias("tenure"),
            count(age_days).alias("purchases"),
            count_if(age_days < 90).alias("purchases_last_quarter"),
            count_if(age_days < 365).alias("purchases_last_year"),
            F.round(typical_order_value, 3).alias("usual_basket"),
        )
        .where("purchases > 0")
    )


def forecast_spend(purchases: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Predict each customer's spend in the last ``horizon_days`` from their earlier purchases.

    Spend spans several orders of magnitude, so a random forest predicts only the ratio of future
    to past purchase frequency, which is converted to spend using the customer's typical order
    value. A quarter of customers are held out to evaluate the forecast against ``actual_spend``.
    """
    purchases = materialize(purchases)
    cutoff = get_snapshot_time(purchases, "invoice_date") - days(horizon_days)
    past_frequency = col("purchases_last_year") + 1
    customers = materialize(
        _build_features_and_targets(purchases, cutoff)
        .withColumn("is_test", is_test_row(["customer_id"]))
        .withColumn("growth", col("later_purchases") / past_frequency)
    )
    forest = trees.fit_forest_regressor(
        customers.where("NOT is_test"), "growth", _PREDICTORS, _NUM_TREES, _MAX_DEPTH
    )
    predicted_spend = col("predicted_growth") * past_frequency * col("usual_basket")
    return trees.with_prediction(
        customers, forest, "predicted_growth", _PREDICTORS
    ).select(
        "customer_id",
        "past_spend",
        "actual_spend",
        "is_test",
        predicted_spend.alias("predicted_spend"),
    )
