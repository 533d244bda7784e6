"""Promote a retrained repurchase classifier only if it outperforms the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillsight.models import purchase, validation
from tillsight.models.purchase import CLASSIFIER
from tillsight.models.trees import Classifier
from tillsight.models.validation import TEST_PERIOD_DAYS, with_nullable_probability
from tillsight.session import run_concurrently
from tillsight.sources.schemas import PURCHASE_KEY
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store

CANDIDATE = "repurchase_candidate"
FIRST_MODEL_AGE_DAYS = 365

_COMPARED_MODELS = ("current", "candidate")


def promote(
    store: Store, purchases: DataFrame, period_days: int = TEST_PERIOD_DAYS
) -> DataFrame:
    """Train a candidate with the last ``period_days`` held out, and promote it if it scores better.

    The lower holdout Brier score wins, and a tie keeps the current model. ``promotion_decision``
    records both scores and the challenged version; it is committed together with any promoted
    model. If the store has no trained classifier, one is first trained as of a year earlier.
    """
    features_df = validation.build_point_in_time_rows(purchases)

    def train_and_save(name: str, days_ago: int) -> Classifier:
        classifier = validation.fit_as_of(features_df, days_ago)
        purchase.save_model(store, name, classifier)
        return classifier

    def load_or_train_current() -> Classifier:
        if purchase.is_trained(store, CLASSIFIER):
            return purchase.load_classifier(store)
        return train_and_save(CLASSIFIER, period_days + FIRST_MODEL_AGE_DAYS)

    current, candidate = run_concurrently(
        store.spark,
        load_or_train_current,
        lambda: train_and_save(CANDIDATE, period_days),
    )
    test_df = validation.get_recent_labelled_rows(features_df, period_days)
    test_df = with_nullable_probability(test_df, current, "current_probability")
    test_df = materialize(
        with_nullable_probability(test_df, candidate, "candidate_probability")
    )
    brier_scores = (
        expr(f"avg(pow({name}_probability - label, 2)) AS {name}_brier")
        for name in _COMPARED_MODELS
    )
    should_promote = expr(
        "coalesce(candidate_brier < current_brier, candidate_brier IS NOT NULL)"
    )
    current_version = lit(store.versions(CLASSIFIER)[CLASSIFIER])
    decision_df = test_df.agg(*brier_scores).withColumns(
        {"promoted": should_promote, "challenged": current_version}
    )
    with store.replacing_together() as transaction:
        promoted = transaction.write("promotion_decision", decision_df).first().promoted
        if promoted:
            purchase.save_model(transaction, CLASSIFIER, candidate)
    return with_nullable_probability(
        test_df, purchase.load_classifier(store), "served_probability"
    ).select(
        *PURCHASE_KEY,
        "label",
        *(f"{name}_probability" for name in _COMPARED_MODELS),
        lit(promoted).alias("promoted"),
        "served_probability",
    )
