"""Repurchase classifier backtesting and grouped cross-validation, stricter than a row split."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from tillsight.functions.columns import union_by_name
from tillsight.functions.dates import elapsed_days
from tillsight.functions.draws import assign_fold
from tillsight.functions.rules import REPURCHASE_DAYS
from tillsight.models import trees
from tillsight.models.purchase import LABEL
from tillsight.models.trees import FOREST_DEPTH, Classifier, UntrainedModel
from tillsight.operators.customers import get_snapshot_time
from tillsight.operators.purchases import prediction_data
from tillsight.session import run_concurrently
from tillsight.sources.schemas import PREDICTORS, PURCHASE_KEY
from tillsight.sources.scratch import materialize

TEST_PERIOD_DAYS = 180
DEPTHS = (5, 10, 15)
FOLDS = 3


def build_point_in_time_rows(purchases: DataFrame) -> DataFrame:
    """Build prediction rows with point-in-time purchase counts, ``age`` in days and ``label``.

    ``purchases`` should be materialized.
    """
    age = elapsed_days(
        "invoice_date", get_snapshot_time(purchases, "invoice_date")
    ).alias("age")
    rows = prediction_data(purchases, count_future=False)
    return materialize(
        rows.select(*PURCHASE_KEY, *PREDICTORS, age, col(LABEL).alias("label"))
    )


def fit_as_of(
    rows: DataFrame, days_ago: int, max_depth: int = FOREST_DEPTH
) -> Classifier:
    """Fit a classifier on the point-in-time rows whose labels were known as of ``days_ago``."""
    train_df = rows.where(col("age") > days_ago + REPURCHASE_DAYS)
    return trees.fit_forest_classifier(train_df, "label", max_depth=max_depth)


def get_recent_labelled_rows(rows: DataFrame, period_days: int) -> DataFrame:
    """Return the point-in-time rows from the last ``period_days`` whose labels are known."""
    return rows.where((col("age") > REPURCHASE_DAYS) & (col("age") < period_days))


def with_nullable_probability(
    rows: DataFrame, classifier: Classifier, name: str
) -> DataFrame:
    """Add the classifier's probability as the column ``name``; null if it is untrained."""
    if isinstance(classifier, UntrainedModel):
        return rows.withColumn(name, lit(None).cast("double"))
    return trees.with_probability(rows, classifier).withColumnRenamed(
        "probability", name
    )


def backtest(
    purchases: DataFrame,
    test_period_days: int = TEST_PERIOD_DAYS,
    max_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train on historical purchases and score the most recent ones with known labels.

    To avoid leakage, purchase counts are point-in-time and training uses only labels that were
    known at the start of the test period. ``purchases`` should be materialized.
    """
    rows = build_point_in_time_rows(purchases)
    classifier = fit_as_of(rows, test_period_days, max_depth)
    return with_nullable_probability(
        get_recent_labelled_rows(rows, test_period_days), classifier, "probability"
    ).select(
        *PURCHASE_KEY,
        col("purchase_count").alias("purchases_so_far"),
        "label",
        "probability",
    )


def cross_validate_depths(
    prediction_rows: DataFrame, depths: Sequence[int] = DEPTHS, num_folds: int = FOLDS
) -> tuple[int, DataFrame]:
    """Return the forest depth with the lowest Brier score, and all out-of-fold predictions.

    Folds are assigned by customer, so no customer is in both a model's training and test sets.
    """
    rows = materialize(
        prediction_rows.select(
            *PURCHASE_KEY,
            *PREDICTORS,
            assign_fold(["customer_id"], num_folds).alias("fold"),
            col(LABEL).alias("label"),
        )
    )

    def predict_fold(depth: int, fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        forest = trees.fit_forest_classifier(
            rows.where(~is_held_out), "label", max_depth=depth
        )
        scored = trees.with_probability(rows.where(is_held_out), forest)
        columns = (*PURCHASE_KEY, "fold", "label", "probability")
        return materialize(scored.select(lit(depth).alias("max_depth"), *columns))

    def predict_all_folds(depth: int) -> DataFrame:
        return union_by_name([predict_fold(depth, fold) for fold in range(num_folds)])

    # Folds run sequentially so that only one forest per depth is in memory at a time.
    jobs = (partial(predict_all_folds, depth) for depth in depths)
    predictions = union_by_name(run_concurrently(rows.sparkSession, *jobs))
    error = col("probability") - col("label")
    brier_scores = predictions.groupBy("max_depth").agg(
        avg(error * error).alias("brier")
    )
    best_row = brier_scores.orderBy("brier", "max_depth").first()
    best_depth = best_row.max_depth if best_row else min(depths)
    return best_depth, predictions.withColumn("is_best", col("max_depth") == best_depth)
