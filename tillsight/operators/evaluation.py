"""Evaluation of model predictions against observed customer outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, floor, lit, when, zeroifnull

from tillsight.functions import rules
from tillsight.functions.dates import elapsed_days
from tillsight.functions.numbers import is_finite, percent, ratio
from tillsight.operators.customers import get_snapshot_time
from tillsight.operators.joins import as_of_join
from tillsight.operators.ordered import (
    WindowMeasure,
    RunningSum,
    GroupTotal,
    with_window_measures,
)
from tillsight.operators.purchases import (
    follows_within,
    purchase_times,
    purchase_values,
)
from tillsight.sources.scratch import materialize


def _distinct_scores(score_log: DataFrame, score_col: str) -> DataFrame:
    columns = ("score_id", "customer_id", "scored_at", "model_version", score_col)
    return score_log.where("customer_id IS NOT NULL").select(*columns).distinct()


def _with_next_purchase(scores: DataFrame, purchases: DataFrame) -> DataFrame:
    return as_of_join(
        scores, purchases, ["customer_id"], "scored_at", "invoice_date", "after"
    )


def label_served_scores(score_log: DataFrame, sales: DataFrame) -> DataFrame:
    """Return served probabilities whose outcome window has closed, with the observed ``label``."""
    purchases = materialize(purchase_times(sales))
    age_days = elapsed_days("scored_at", get_snapshot_time(purchases, "invoice_date"))
    scores = _distinct_scores(score_log, "probability").where(
        rules.is_probability(col("probability")) & (age_days > rules.REPURCHASE_DAYS)
    )
    label = follows_within("scored_at", "invoice_date").cast("int")
    return _with_next_purchase(scores, purchases).select(
        *scores.columns, label.alias("label")
    )


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1 (0 if undefined)."""
    actual = col("label") == 1
    predicted = col("probability") > 0.5
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    metrics = {
        "accuracy": ratio(tp + tn, tp + fp + fn + tn),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }
    return (
        scored.groupBy(*group_cols)
        .agg(
            count_if(actual & predicted).alias("tp"),
            count_if(~actual & predicted).alias("fp"),
            count_if(actual & ~predicted).alias("fn"),
            count_if(~actual & ~predicted).alias("tn"),
        )
        .withColumns({name: zeroifnull(value) for name, value in metrics.items()})
    )


def calibration(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute predicted and observed repurchase rates and the Brier score per propensity band."""
    error = col("probability") - col("label")
    return scored.groupBy(
        *group_cols, rules.propensity_band(col("probability")).alias("band")
    ).agg(
        F.count("*").alias("n_scores"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("repurchase_rate"),
        avg(error * error).alias("brier"),
    )


def _cumulative_counts_by_score(
    scored: DataFrame, group_cols: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Count positive and negative labels per probability, with running sums in descending order."""
    label_counts = scored.groupBy(*group_cols, "probability").agg(
        count_if(col("label") == 1).alias("hits"),
        count_if(col("label") == 0).alias("misses"),
    )
    return with_window_measures(
        materialize(label_counts),
        group_cols,
        [-col("probability")],
        hits_so_far=RunningSum("hits"),
        misses_so_far=RunningSum("misses"),
        **measures,
    )


def ranking_metrics(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC and average precision.

    Both are derived from cumulative counts over the distinct probabilities in descending order,
    so no pairwise comparison or binning is needed.
    """
    ranked = _cumulative_counts_by_score(scored, group_cols)
    positives = col("hits")
    cum_positives = col("hits_so_far")
    concordant_pairs = F.sum(col("misses") * (cum_positives - positives / 2))
    precision = ratio(cum_positives, cum_positives + col("misses_so_far"))
    return ranked.groupBy(*group_cols).agg(
        F.sum(positives).alias("positives"),
        F.sum("misses").alias("negatives"),
        ratio(
            concordant_pairs, F.sum(positives).cast("double") * F.sum("misses")
        ).alias("auc"),
        ratio(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )


def cumulative_gains(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the cumulative share of repurchases captured per score decile, highest first.

    Tied probabilities are all assigned to the decile where the tie starts, so ``threshold`` is a
    usable cutoff.
    """
    count = expr("hits + misses")
    cum_count = expr("hits_so_far + misses_so_far")
    ranked = _cumulative_counts_by_score(
        scored, group_cols, all_hits=GroupTotal("hits"), all_scores=GroupTotal(count)
    )
    decile = floor((cum_count - count) * 10 / col("all_scores")).cast("int") + 1
    rate = ratio(F.sum("hits"), F.sum(count))
    return ranked.groupBy(*group_cols, decile.alias("decile")).agg(
        F.min("probability").alias("threshold"),
        F.sum(count).alias("n_scores"),
        rate.alias("repurchase_rate"),
        ratio(rate, ratio(F.max("all_hits"), F.max("all_scores"))).alias("lift"),
        percent(F.max(cum_count), F.max("all_scores")).alias("contacted_pct"),
        percent(F.max("hits_so_far"), F.max("all_hits")).alias("captured_pct"),
    )


def value_error(score_log: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each model's MAE against the customer's next purchase value, with no time limit."""
    predicted = col("predicted_value")
    actual = col("total_price").cast("double")
    scores = _distinct_scores(score_log, "predicted_value").where(is_finite(predicted))
    return (
        _with_next_purchase(scores, purchase_values(sales))
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n_scores"),
            F.count(actual).alias("n_matched"),
            avg(F.abs(predicted - actual)).alias("mae"),
            avg(when(actual.isNotNull(), predicted)).alias("mean_predicted"),
            avg(actual).alias("mean_actual"),
        )
    )


def feature_drift(
    training: DataFrame, requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute training and request means and the exact Kolmogorov-Smirnov distance per feature."""

    def select_features(df: DataFrame, is_training: bool) -> DataFrame:
        feature_cols = (col(feature).cast("double") for feature in features)
        return df.select(lit(is_training).alias("is_training"), *feature_cols)

    # This row counts toward neither input and keeps every feature listed when both are empty.
    placeholder = training.sparkSession.range(0, 1, numPartitions=1).select(
        lit(None).alias("is_training"),
        *(lit(0.0).alias(feature) for feature in features),
    )
    histogram = (
        select_features(training, True)
        .unionByName(select_features(requests, False))
        .unionByName(placeholder)
        .unpivot(["is_training"], list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            count_if("is_training").alias("learned"),
            count_if(~col("is_training")).alias("asked"),
        )
    )
    cumulative = with_window_measures(
        materialize(histogram),
        ["feature"],
        ["value"],
        learned_so_far=RunningSum("learned"),
        asked_so_far=RunningSum("asked"),
        n_training=GroupTotal("learned"),
        n_requests=GroupTotal("asked"),
    )
    cdf_diff = F.abs(
        ratio("learned_so_far", "n_training") - ratio("asked_so_far", "n_requests")
    )
    return cumulative.groupBy("feature", "n_training", "n_requests").agg(
        ratio(F.sum(col("value") * col("learned")), "n_training").alias(
            "training_mean"
        ),
        ratio(F.sum(col("value") * col("asked")), "n_requests").alias("request_mean"),
        F.max(cdf_diff).alias("max_gap"),
    )
