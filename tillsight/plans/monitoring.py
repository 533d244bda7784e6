"""Jobs that evaluate served scores against actual outcomes and check requests for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import evaluation, requests
from tillsight.plans.inputs import Inputs
from tillsight.sources.schemas import PREDICTORS

_MODEL_GROUP_KEYS = ["model_version"]


def _load_labeled_scores(inputs: Inputs) -> DataFrame:
    return evaluation.label_served_scores(inputs.table("score_log"), inputs.sales())


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion counts, accuracy, precision, recall and F1 of each model's served scores.

    A probability above 0.5 predicts a purchase within 30 days. Scores too recent to have an outcome
    are excluded.
    """
    return evaluation.classification_metrics(
        _load_labeled_scores(Inputs(spark, data_dir)), _MODEL_GROUP_KEYS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed repurchase rates per model and propensity band.

    Expected values are weighted by the probability, so their accuracy depends on its calibration.
    """
    return evaluation.calibration(
        _load_labeled_scores(Inputs(spark, data_dir)), _MODEL_GROUP_KEYS
    )


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact metrics for how well each model ranks returning customers above the others.

    Audiences are selected from the top of a ranking, so ROC AUC and average precision matter even
    when the probabilities are poorly calibrated.
    """
    return evaluation.ranking_metrics(
        _load_labeled_scores(Inputs(spark, data_dir)), _MODEL_GROUP_KEYS
    )


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains by score decile.

    Each row gives a probability threshold with the share of scores above it and the share of
    repurchases among those, for choosing a campaign's targeting cutoff.
    """
    return evaluation.cumulative_gains(
        _load_labeled_scores(Inputs(spark, data_dir)), _MODEL_GROUP_KEYS
    )


def value_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of each model's served value predictions against actual purchases.

    Each prediction is compared with the customer's next purchase, with no time limit; ``n_matched``
    counts the predictions that had one.
    """
    inputs = Inputs(spark, data_dir)
    return evaluation.value_error(inputs.table("score_log"), inputs.sales())


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each predictor between the training data and scoring requests.

    ``max_gap`` is the Kolmogorov-Smirnov distance, from 0 for identical distributions to 1 for no
    overlap. Scores are less reliable when it is large.
    """
    inputs = Inputs(spark, data_dir)
    valid_requests = requests.encode(inputs.table("scoring_requests")).where("is_valid")
    return evaluation.feature_drift(inputs.training_rows(), valid_requests, PREDICTORS)
