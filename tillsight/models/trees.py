"""Tree ensemble training and scoring, with settings shared by all jobs."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillsight.functions.draws import SEED
from tillsight.models import ensembles, histograms
from tillsight.session import task_rows
from tillsight.sources.schemas import PREDICTORS, PURCHASE_KEY
from tillsight.sources.scratch import enable_checkpoints

log = logging.getLogger(__name__)

FOREST_TREES = 100
FOREST_DEPTH = 10

# Training uses sqrt(row count / unit rows) partitions, so both their number and size grow with the
# data. Boosting launches its tasks hundreds of times, so it uses fewer partitions.
_FOREST_UNIT_ROWS = 1000
_BOOSTING_UNIT_ROWS = 25_000
_HISTOGRAM_UNIT_ROWS = 10_000

# Maximum number of rows that a task bins and holds as one block.
_BLOCK_ROWS = 1_000_000

# Declaring both classes keeps the probability of class 1 defined when no row has that label.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class UntrainedModel:
    """Placeholder for a model with no training data; always predicts 0."""


Classifier = (
    RandomForestClassificationModel
    | ensembles.Forest
    | ensembles.SavedForest
    | UntrainedModel
)
Regressor = GBTRegressionModel | RandomForestRegressionModel | UntrainedModel


def _assemble_features(rows: DataFrame, predictors: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(predictors), outputCol="features").transform(
        rows
    )


def _fit(
    estimator: Estimator,
    rows: DataFrame,
    predictors: Sequence[str],
    label: Column,
    unit_rows: int,
    fit_from_histograms: Callable[..., Classifier | Regressor] | None = None,
) -> Classifier | Regressor:
    """Fit the estimator with partitioning and row order determined only by the data.

    Bootstrap sampling is seeded per partition, so this makes training reproducible on any cluster,
    even after executor loss. Inputs above the per-task row limit use ``fit_from_histograms``, if
    given, with the estimator's settings. ``rows`` should be materialized.
    """
    count = rows.count()
    if not count:
        log.warning(
            "%s has no training rows and stays untrained.", type(estimator).__name__
        )
        return UntrainedModel()
    enable_checkpoints(rows.sparkSession)
    key_columns = [column for column in PURCHASE_KEY if column in rows.columns]
    row_hash = xxhash64(*key_columns, *predictors, "label")
    train_df = rows.select(*key_columns, *predictors, label)

    def repartition_and_sort(num_tasks: float) -> DataFrame:
        return train_df.repartition(
            math.ceil(num_tasks), row_hash
        ).sortWithinPartitions(row_hash)

    if (
        fit_from_histograms
        and estimator.getMaxDepth()
        and count > task_rows(rows.sparkSession)
    ):
        num_tasks = max(
            math.sqrt(count / max(unit_rows, _HISTOGRAM_UNIT_ROWS)), count / _BLOCK_ROWS
        )
        edges = histograms.compute_bin_edges(train_df, predictors, row_hash)
        return fit_from_histograms(
            estimator,
            repartition_and_sort(num_tasks).select(*predictors, "label"),
            edges,
        )
    return estimator.fit(
        _assemble_features(
            repartition_and_sort(math.sqrt(count / unit_rows)), predictors
        )
    )


def _label_column(target: str, metadata: dict | None = None) -> Column:
    return col(target).cast("double").alias("label", metadata=metadata)


def _forest_params(trees: int, max_depth: int, seed: int) -> dict:
    # Caching node ids costs an integer per row and tree, but avoids re-traversing at each level.
    return {
        "numTrees": trees,
        "maxDepth": max_depth,
        "seed": seed,
        "cacheNodeIds": True,
    }


def fit_forest_classifier(
    rows: DataFrame,
    label: str,
    predictors: Sequence[str] = PREDICTORS,
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> Classifier:
    """Fit a random forest on a 0/1 label, considering sqrt(n) of the n predictors per split.

    Only ``max_depth`` limits tree size, and therefore the size of the model sent to the executors.
    """
    forest = RandomForestClassifier(
        featureSubsetStrategy=str(math.isqrt(len(predictors))),
        **_forest_params(trees, max_depth, seed),
    )
    binary_label = _label_column(label, _BINARY_LABEL_METADATA)
    return _fit(
        forest, rows, predictors, binary_label, _FOREST_UNIT_ROWS, ensembles.forest
    )


def fit_forest_regressor(
    rows: DataFrame,
    target: str,
    predictors: Sequence[str],
    trees: int = FOREST_TREES,
    max_depth: int = FOREST_DEPTH,
    seed: int = SEED,
) -> Regressor:
    """Fit a random forest regressor; predictions stay within the range of the training targets."""
    forest = RandomForestRegressor(**_forest_params(trees, max_depth, seed))
    return _fit(forest, rows, predictors, _label_column(target), _FOREST_UNIT_ROWS)


def fit_boosted_regressor(
    rows: DataFrame,
    target: str,
    predictors: Sequence[str] = PREDICTORS,
    stages: int = 100,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    seed: int = SEED,
) -> Regressor:
    """Fit a gradient-boosted tree regressor with squared loss."""
    # MLlib fits each stage to twice the residual, so its step is half the usual learning rate.
    gbt = GBTRegressor(
        maxIter=stages, maxDepth=max_depth, stepSize=learning_rate / 2, seed=seed
    )
    return _fit(
        gbt,
        rows,
        predictors,
        _label_column(target),
        _BOOSTING_UNIT_ROWS,
        ensembles.boosted,
    )


def with_probability(
    rows: DataFrame, classifier: Classifier, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Add a ``probability`` column with the predicted probability of class 1."""
    if isinstance(classifier, UntrainedModel):
        return rows.withColumn("probability", lit(0.0))
    if isinstance(classifier, ensembles.Forest | ensembles.SavedForest):
        return rows.withColumn("probability", classifier.probability(predictors))
    probability_only_params = {
        classifier.rawPredictionCol: "",
        classifier.predictionCol: "",
    }
    scored = classifier.transform(
        _assemble_features(rows, predictors), probability_only_params
    )
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_prediction(
    rows: DataFrame,
    regressor: Regressor,
    name: str,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Add a regressor's prediction as the column ``name``."""
    if isinstance(regressor, UntrainedModel):
        return rows.withColumn(name, lit(0.0))
    scored = regressor.transform(_assemble_features(rows, predictors))
    return scored.select(*rows.columns, col("prediction").alias(name))
