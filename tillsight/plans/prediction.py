"""Jobs that prepare purchase histories, train the purchase models and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.models import explanation, forecast, purchase, release, trees, validation
from tillsight.models.purchase import LABEL, TARGET
from tillsight.models.trees import FOREST_DEPTH
from tillsight.operators import purchases, requests
from tillsight.plans import stages
from tillsight.plans.inputs import Inputs
from tillsight.sources.schemas import PURCHASE_KEY
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store


def _split_prediction_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        purchases.with_train_test_split(Inputs(spark, data_dir).training_rows())
    )


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale lines into one purchase event per customer and timestamp.

    Invoices with the same timestamp count as one visit, which is the unit the models predict.
    """
    return purchases.purchase_events(Inputs(spark, data_dir).sales())


def repurchase_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each repeat purchase with its previous basket and a 30-day repurchase label.

    These are the classifier's training examples. A first purchase has no previous basket and is
    excluded; a last purchase gets a sentinel of 999 days until the next one and the label 0.
    """
    return Store(spark, out_dir).write(
        "prediction_data", Inputs(spark, data_dir).prediction_data()
    )


def next_value_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the eight predictors with the value of the next purchase.

    These are the regressor's training examples. Purchases with no next purchase within 999 days are
    filtered out before targets are computed, so they are used as neither examples nor targets.
    """
    return purchases.next_value_data(Inputs(spark, data_dir).training_rows())


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out 25% of the prediction data as a test set.

    Each row is assigned by a hash of its customer and timestamp, so the assignment is stable when
    data is added or repartitioned.
    """
    dataset = purchases.with_train_test_split(Inputs(spark, data_dir).training_rows())
    return dataset.select(*PURCHASE_KEY, LABEL, "is_test")


def train_purchase_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train and save both purchase models and report their test set metrics.

    Returns one row per model. ``baseline`` is the metric for a constant prediction: accuracy for
    the classifier and mean absolute error for the regressor.
    """
    store = Store(spark, out_dir)
    store.write("clean_sales", Inputs(spark, data_dir).sales())
    return stages.train(store, max_depth)


def repurchase_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train a classifier for repurchase within 30 days and return predictions for every row.

    Fits and saves a random forest of 100 trees. Only rows marked ``is_test`` are out of sample.
    """
    dataset = _split_prediction_data(spark, data_dir)
    classifier = purchase.fit_classifier(dataset, max_depth)
    purchase.save_model(Store(spark, out_dir), purchase.CLASSIFIER, classifier)
    return trees.with_probability(dataset, classifier).select(
        *PURCHASE_KEY,
        col(LABEL).alias("label"),
        "is_test",
        "probability",
        (col("probability") > 0.5).cast("int").alias("prediction"),
    )


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Rank the predictors by their feature importance in the repurchase classifier.

    Importances are based on the forest's decrease in impurity and sum to 1.
    """
    dataset = _split_prediction_data(spark, data_dir)
    ranking = purchase.get_feature_importances(
        spark, purchase.fit_classifier(dataset, max_depth)
    )
    return Store(spark, out_dir).write("feature_importances", ranking)


def permutation_importances(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Rank the classifier's predictors by permutation importance on the test set.

    Complements ``feature_importances``, which is biased towards high-cardinality predictors. An
    error increase near 0 means that the predictor could be dropped.
    """
    dataset = _split_prediction_data(spark, data_dir)
    classifier = purchase.fit_classifier(dataset, max_depth)
    return explanation.permutation_importances(
        dataset.where("is_test"), classifier, LABEL
    )


def next_value_regressor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a regressor for the next purchase value and return predictions for every row.

    Fits and saves gradient-boosted trees. Only rows marked ``is_test`` are out of sample.
    """
    dataset = materialize(
        purchases.with_train_test_split(next_value_training_set(spark, data_dir))
    )
    regressor = purchase.fit_regressor(dataset)
    purchase.save_model(Store(spark, out_dir), purchase.REGRESSOR, regressor)
    predictions = trees.with_prediction(dataset, regressor, "predicted_value")
    return predictions.select(*PURCHASE_KEY, TARGET, "is_test", "predicted_value")


def repurchase_backtest(
    spark: SparkSession, data_dir: str, max_depth: int = FOREST_DEPTH
) -> DataFrame:
    """Backtest the repurchase classifier on a time-based split to avoid look-ahead bias.

    Returns predictions for the last six months, excluding the final 31 days, whose outcomes are not
    yet known. They estimate production performance, which a row-level split overstates.
    """
    return validation.backtest(
        Inputs(spark, data_dir).model_purchases(), max_depth=max_depth
    )


def tune_repurchase_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune forest depth by customer-grouped cross-validation, then refit and save the best model.

    Returns the out-of-fold prediction for every row at each of the depths 5, 10 and 15.
    ``is_best`` marks the depth with the lowest Brier score.
    """
    dataset = materialize(Inputs(spark, data_dir).training_rows())
    best_depth, predictions = validation.cross_validate_depths(dataset)
    best_model = trees.fit_forest_classifier(dataset, LABEL, max_depth=best_depth)
    purchase.save_model(Store(spark, out_dir), purchase.CLASSIFIER, best_model)
    return predictions


def promote_repurchase_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the repurchase classifier and promote it only if it outperforms the saved model.

    Both are evaluated on the last six months, which are held out from the candidate's training. If
    no model is saved, one trained as of a year earlier is the incumbent. Returns the predictions of
    both models and the one that is served.
    """
    return release.promote(
        Store(spark, out_dir), Inputs(spark, data_dir).model_purchases()
    )


def encode_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring requests as the eight predictors and flag those that cannot be scored.

    Retries are deduplicated. Unusual numeric values are accepted, but day and month must be full
    English names.
    """
    return requests.encode(Inputs(spark, data_dir).table("scoring_requests"))


def score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each request with the saved models, adding a probability, value, band and actions.

    Invalid requests are kept, without scores. A model is trained first only if it has no saved
    version.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    scoring_requests = inputs.table("scoring_requests")
    playbook = inputs.table("playbook_actions")
    stages.fit_missing_models(store, inputs.training_rows)
    return stages.score(store, scoring_requests, playbook)


def score_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every customer as of the latest sale with the saved models.

    Each customer's last purchase is used as the previous basket. A model is trained first only if
    it has no saved version.
    """
    store = Store(spark, out_dir)
    events = Inputs(spark, data_dir).model_purchases()
    stages.fit_missing_models(store, lambda: purchases.prediction_data(events))
    return stages.score_customers(store, events)


def explain_customer_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Compute each factor's contribution to each customer's repurchase probability.

    Returns five rows per customer, whose contributions sum to the difference between the customer's
    probability and that of a baseline customer with median predictor values.
    """
    events = Inputs(spark, data_dir).purchases()
    dataset = materialize(
        purchases.with_train_test_split(purchases.prediction_data(events))
    )
    predictors = purchases.current_predictors(events)
    contributions = explanation.explain(
        predictors, purchase.fit_classifier(dataset, max_depth)
    )
    return Store(spark, out_dir).write("score_explanations", contributions)


def forecast_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's spend over a one-year horizon, to guide retention budgets.

    The forecast is made as of a year before the latest sale, so the result includes
    ``actual_spend`` for evaluation on the customers marked ``is_test``.
    """
    return forecast.forecast_spend(
        purchases.purchase_values(Inputs(spark, data_dir).sales())
    )
