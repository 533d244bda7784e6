"""Train, store, evaluate and apply the repurchase classifier and next-purchase-value regressor."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, when, zeroifnull

from tillsight.functions.columns import all_not_null
from tillsight.functions.numbers import ratio
from tillsight.models import ensembles, trees
from tillsight.models.trees import Classifier, Regressor, UntrainedModel
from tillsight.operators.evaluation import classification_metrics
from tillsight.operators.marketing import with_propensity
from tillsight.session import run_concurrently
from tillsight.sources.schemas import PREDICTORS
from tillsight.sources.store import Store
from tillsight.sources.tables import create_small_table

log = logging.getLogger(__name__)

CLASSIFIER = "repurchase_model"
REGRESSOR = "next_value_model"
UNTRAINED = "untrained"

LABEL = "will_purchase_next_month"
TARGET = "next_purchase_value"

_SCORE_COLUMNS = ("probability", "predicted_value")

IMPORTANCES_SCHEMA = {"feature": "string", "importance": "double", "position": "int"}
METRICS_SCHEMA = {
    "model": "string",
    "n_rows": "bigint",
    "target_mean": "double",
    "n_test": "bigint",
    "accuracy": "double",
    "precision": "double",
    "recall": "double",
    "f1": "double",
    "mae": "double",
    "baseline": "double",
}


def is_trained(store: Store, name: str) -> bool:
    """Return whether the model ``name`` is saved and is not an untrained placeholder."""
    return store.has(name) and store.note(name) != UNTRAINED


def save_model(store: Store, name: str, model: Classifier | Regressor) -> bool:
    """Save ``model`` as ``name`` and return whether it was saved.

    An untrained model never replaces a trained one.
    """
    is_fitted = not isinstance(model, UntrainedModel)
    if not is_fitted and is_trained(store, name):
        log.warning("Nothing was learned, so the saved '%s' stays in force.", name)
        return False
    with store.replacing(name, note=None if is_fitted else UNTRAINED) as model_dir:
        if is_fitted:
            model.save(model_dir)
    return True


def _load_model(store: Store, name: str, loader: Callable) -> Classifier | Regressor:
    store.require(name, stage="train")
    if is_trained(store, name):
        return loader(store.location(name))
    log.warning("The saved '%s' is untrained and predicts 0 for every case.", name)
    return UntrainedModel()


def load_classifier(store: Store) -> Classifier:
    """Load the saved repurchase classifier."""
    return _load_model(store, CLASSIFIER, partial(ensembles.load_forest, store.spark))


def load_regressor(store: Store) -> Regressor:
    """Load the saved next-value regressor."""
    return _load_model(store, REGRESSOR, GBTRegressionModel.load)


def restore_classifier(store: Store, version: str) -> None:
    """Roll back the repurchase classifier to an earlier version, such as ``v000001``."""
    restored_model = RandomForestClassificationModel.load(
        f"{store.path(CLASSIFIER)}/{version}"
    )
    save_model(store, CLASSIFIER, restored_model)


def fit_classifier(df: DataFrame, max_depth: int = trees.FOREST_DEPTH) -> Classifier:
    """Fit the repurchase random forest on the rows that are not marked ``is_test``."""
    return trees.fit_forest_classifier(
        df.where("NOT is_test"), LABEL, max_depth=max_depth
    )


def fit_regressor(df: DataFrame) -> Regressor:
    """Fit the gradient-boosted next-value regressor on the rows that are not marked ``is_test``."""
    return trees.fit_boosted_regressor(df.where("NOT is_test"), TARGET)


def get_feature_importances(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return the forest's impurity-based feature importances in descending order."""
    importances = dict.fromkeys(PREDICTORS, 0.0).items()
    if not isinstance(classifier, UntrainedModel):
        importances = zip(
            PREDICTORS, classifier.featureImportances.toArray().tolist(), strict=True
        )
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
    rows = ((*item, position) for position, item in enumerate(ranked, start=1))
    return create_small_table(spark, rows, IMPORTANCES_SCHEMA)


def _describe_split(df: DataFrame, target: str) -> tuple[dict, float]:
    """Return summary statistics (row count, target mean, test row count) and the training mean."""
    stats_df = df.agg(
        count("*").alias("n_rows"),
        avg(target).alias("target_mean"),
        count_if("is_test").alias("n_test"),
        avg(when(~col("is_test"), col(target))).alias("training_mean"),
    )
    stats = stats_df.first().asDict()
    return stats, stats.pop("training_mean") or 0.0


def evaluate_classifier(classifier: Classifier, df: DataFrame) -> dict:
    """Compute test set metrics, with a baseline that predicts the majority training class."""
    stats, training_mean = _describe_split(df, LABEL)
    test_df = df.where("is_test").withColumnRenamed(LABEL, "label")
    baseline_correct = expr("tp + fn" if training_mean > 0.5 else "tn + fp")
    metrics_df = classification_metrics(
        trees.with_probability(test_df, classifier)
    ).withColumn("baseline", zeroifnull(ratio(baseline_correct, lit(stats["n_test"]))))
    return {"model": "repurchase", **stats, **metrics_df.first().asDict()}


def evaluate_regressor(regressor: Regressor, df: DataFrame) -> dict:
    """Compute test set mean absolute error, with a baseline that predicts the training mean."""
    stats, training_mean = _describe_split(df, TARGET)
    metrics_df = trees.with_prediction(
        df.where("is_test"), regressor, "predicted_value"
    ).agg(
        avg(F.abs(col(TARGET) - col("predicted_value"))).alias("mae"),
        avg(F.abs(col(TARGET) - training_mean)).alias("baseline"),
    )
    return {"model": "next_value", **stats, **metrics_df.first().asDict()}


def build_metrics_table(spark: SparkSession, *judgements: dict) -> DataFrame:
    """Build a table with one row per evaluated model; metrics that do not apply are null."""
    rows = (
        [metrics.get(column) for column in METRICS_SCHEMA] for metrics in judgements
    )
    return create_small_table(spark, rows, METRICS_SCHEMA)


@dataclass(frozen=True)
class PurchaseModels:
    """The repurchase classifier and next-value regressor, bundled for scoring."""

    classifier: Classifier
    regressor: Regressor

    @classmethod
    def load(cls, store: Store) -> PurchaseModels:
        """Load both saved models, or raise an error listing the missing ones."""
        store.require(CLASSIFIER, REGRESSOR, stage="train")
        loaders = (lambda: load_classifier(store), lambda: load_regressor(store))
        return cls(*run_concurrently(store.spark, *loaders))

    def score(self, df: DataFrame) -> DataFrame:
        """Add probability, predicted value, expected value, band and strategy columns.

        Supports streaming DataFrames. Rows with a null predictor are kept and get null scores.
        """
        inputs = {f"input_{name}": zeroifnull(name) for name in PREDICTORS}
        scored_df = trees.with_probability(
            df.withColumns(inputs), self.classifier, list(inputs)
        )
        scored_df = trees.with_prediction(
            scored_df, self.regressor, "predicted_value", list(inputs)
        )
        score_cols = (
            when(all_not_null(PREDICTORS), col(name)).alias(name)
            for name in _SCORE_COLUMNS
        )
        return with_propensity(scored_df.select(*df.columns, *score_cols))
