"""Tests for model training, scoring and evaluation on held-out data."""

import math
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.awkward_shop import write_shop_dataset
from tests.support import (
    failing_at,
    make_invoice_line,
    rows,
    run_jobs,
    run_sql,
    settings,
)
from tillsight.models import explanation, purchase, release, trees
from tillsight.plans import prediction, stages
from tillsight.plans.inputs import Inputs
from tillsight.sources.schemas import HISTORY_PREDICTORS, PREDICTORS, PURCHASE_KEY
from tillsight.sources.scratch import materialize
from tillsight.sources.store import COMMITS_DIR, Store
from tillsight.sources.tables import read_input, create_small_table

KEY_COLUMNS = list(PURCHASE_KEY)
ML_JOBS = [
    "tune_repurchase_classifier",
    "train_purchase_models",
    "score_requests",
    "stream_score_requests",
    "score_customers",
    "next_value_regressor",
    "repurchase_classifier",
    "feature_importances",
    "repurchase_backtest",
    "explain_customer_scores",
    "forecast_customer_spend",
    "train_test_split",
    "permutation_importances",
    "promote_repurchase_model",
]


@pytest.fixture(scope="module")
def result(spark, small_dir):
    futures = run_jobs(spark, small_dir, ML_JOBS)
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def stated(small_dir):
    return lambda name: run_sql(small_dir, name).to_pandas()


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic training data labelled 1 for frequent customers with a short repurchase interval."""
    features = np.random.default_rng(0).integers(0, 10, (1500, 8)).astype(float)
    labels = (features[:, 0] < 6) & (features[:, 4] > 3)
    schema = dict.fromkeys((*PREDICTORS, "label"), "double")
    return materialize(
        create_small_table(spark, np.c_[features, labels].tolist(), schema)
    )


def auc(scored):
    is_positive = scored.label == 1
    rank_sum = scored.probability.rank()[is_positive].sum()
    return (
        (rank_sum - math.comb(is_positive.sum() + 1, 2))
        / is_positive.sum()
        / (~is_positive).sum()
    )


def is_a_quarter(is_test):
    return abs(is_test.sum() - len(is_test) / 4) <= 2 * math.sqrt(len(is_test)) + 1


def rank_correlation(x, y):
    return x.rank().corr(y.rank())


def beats_mean_baseline(df, target_col, prediction_col):
    test_df = df[df.is_test]
    training_mean = df[target_col][~df.is_test].mean()
    mae = (test_df[target_col] - test_df[prediction_col]).abs().mean()
    return mae < (test_df[target_col] - training_mean).abs().mean()


def assert_rows_match(actual, expected, join_keys):
    merged = actual.merge(expected, on=join_keys, suffixes=("", "_expected"))
    assert len(merged) == len(actual) == len(expected)
    return merged


def test_split_holds_out_a_quarter_per_label_and_year(result, stated):
    split = result("train_test_split")
    assert_rows_match(
        split, stated("repurchase_training_set"), [*KEY_COLUMNS, purchase.LABEL]
    )
    for group_key in (split[purchase.LABEL], split.invoice_date.dt.year):
        assert split.is_test.groupby(group_key).apply(is_a_quarter).all()


def test_classifier_beats_majority_class_baseline(result, stated):
    scored = assert_rows_match(
        result("repurchase_classifier"), stated("repurchase_training_set"), KEY_COLUMNS
    )
    test_df = scored[scored.is_test]
    assert is_a_quarter(scored.is_test) and scored.probability.between(0, 1).all()
    assert (scored.label == scored[purchase.LABEL]).all()
    assert (test_df.prediction == test_df.label).mean() > max(
        test_df.label.mean(), 1 - test_df.label.mean()
    )
    assert auc(test_df) >= 0.7


def test_regressor_beats_mean_baseline(result, stated):
    scored = result("next_value_regressor")
    assert_rows_match(
        scored, stated("next_value_training_set"), [*KEY_COLUMNS, purchase.TARGET]
    )
    assert is_a_quarter(scored.is_test)
    assert beats_mean_baseline(scored, purchase.TARGET, "predicted_value")


def test_reported_metrics_are_computed_on_test_set(result):
    metrics = result("train_purchase_models").set_index("model")
    classifier_df = result("repurchase_classifier")
    regressor_df = result("next_value_regressor")
    test_df = classifier_df[classifier_df.is_test]
    reported = metrics.loc["repurchase"]
    majority_class = classifier_df.label[~classifier_df.is_test].mode()[0]
    assert (reported.n_rows, reported.n_test) == (len(classifier_df), len(test_df))
    assert reported.accuracy == pytest.approx(
        (test_df.label == test_df.prediction).mean()
    )
    assert reported.baseline == pytest.approx((test_df.label == majority_class).mean())
    assert reported.f1 == pytest.approx(
        2 / (1 / reported.precision + 1 / reported.recall)
    )
    test_df = regressor_df[regressor_df.is_test]
    reported = metrics.loc["next_value"]
    assert reported.target_mean == pytest.approx(
        regressor_df.next_purchase_value.mean()
    )
    residuals = test_df.next_purchase_value - test_df.predicted_value
    assert reported.mae == pytest.approx(residuals.abs().mean())
    assert reported.mae < reported.baseline and pd.isna(reported.accuracy)


def test_feature_importances_rank_purchase_history_above_is_weekend(result):
    ranking = result("feature_importances").sort_values("position").set_index("feature")
    assert sorted(ranking.index) == sorted(PREDICTORS)
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.importance.is_monotonic_decreasing
    history_ranks = ranking.position[["purchase_count", "days_since_prev_purchase"]]
    assert (history_ranks < ranking.position["is_weekend"]).all()


def test_batch_and_streaming_request_scores_match(result, stated):
    scored = assert_rows_match(
        result("score_requests"),
        stated("encode_scoring_requests"),
        ["request_id", "is_valid"],
    )
    output_cols = [
        "probability",
        "predicted_value",
        "expected_value",
        "band",
        "strategy",
        "actions",
    ]
    valid_df = scored[scored.is_valid]
    assert scored[~scored.is_valid][output_cols].isna().all(axis=None)
    assert valid_df[output_cols].notna().all(axis=None)
    assert (
        valid_df.expected_value == valid_df.probability * valid_df.predicted_value
    ).all()
    assert valid_df.groupby(list(PREDICTORS)).probability.nunique().max() == 1
    assert rank_correlation(valid_df.probability, valid_df.purchase_count) > 0
    assert rank_correlation(valid_df.predicted_value, valid_df.prev_total_price) > 0
    merged = assert_rows_match(
        result("stream_score_requests"), valid_df, ["request_id", "band"]
    )
    np.testing.assert_allclose(merged.expected_value, merged.expected_value_expected)


def test_customers_are_scored_from_latest_purchase(result, stated):
    events = stated("purchase_events").sort_values("invoice_date")
    latest = (
        events.groupby("customer_id")
        .last()
        .assign(n=events.groupby("customer_id").size())
    )
    scored = assert_rows_match(
        result("score_customers"), latest.reset_index(), "customer_id"
    )
    snapshot_date = events.invoice_date.max()
    assert (
        scored.days_since_prev_purchase == (snapshot_date - scored.invoice_date).dt.days
    ).all()
    assert (scored.prev_total_price == scored.total_price).all()
    assert (scored.prev_unique_products == scored.unique_products).all()
    assert (scored.purchase_count == scored.n).all()
    assert set(zip(scored.day_of_week, scored.month)) == {
        (snapshot_date.weekday(), snapshot_date.month)
    }
    assert rank_correlation(scored.probability, scored.purchase_count) > 0
    assert rank_correlation(scored.predicted_value, scored.prev_total_price) > 0


def test_backtest_uses_point_in_time_counts_and_meets_auc_threshold(result, stated):
    training_df = stated("repurchase_training_set").sort_values(KEY_COLUMNS)
    training_df["purchases_so_far"] = training_df.groupby("customer_id").cumcount() + 2
    age_days = (
        stated("purchase_events").invoice_date.max() - training_df.invoice_date
    ).dt.days
    scored = result("repurchase_backtest")
    assert_rows_match(
        scored,
        training_df[age_days.between(31, 179)],
        [*KEY_COLUMNS, "purchases_so_far"],
    )
    assert auc(scored) >= 0.62


def test_tuning_groups_folds_by_customer_and_selects_lowest_brier_score(result, stated):
    scored = result("tune_repurchase_classifier")
    brier = ((scored.probability - scored.label) ** 2).groupby(scored.max_depth).mean()
    assert list(brier.index) == [5, 10, 15] and set(scored.fold) == {0, 1, 2}
    assert scored.groupby("customer_id").fold.nunique().max() == 1
    assert set(scored.max_depth[scored.is_best]) == {brier.idxmin()}
    assert brier.min() < scored.label.var(ddof=0)
    for _, depth_df in scored.groupby("max_depth"):
        assert_rows_match(depth_df, stated("repurchase_training_set"), KEY_COLUMNS)


def test_spend_forecast_beats_mean_baseline(result, stated):
    events = stated("purchase_events")
    is_past = events.invoice_date <= events.invoice_date.max() - pd.Timedelta(days=365)
    events = events.assign(is_past=is_past)
    spend = events.pivot_table("total_price", "customer_id", "is_past", "sum")
    spend = spend.dropna(subset=[True]).fillna(0)
    forecast = result("forecast_customer_spend").set_index("customer_id").sort_index()
    np.testing.assert_allclose(forecast[["actual_spend", "past_spend"]], spend)
    assert (
        is_a_quarter(forecast.is_test)
        and forecast.predicted_spend.between(0, 1e12).all()
    )
    assert beats_mean_baseline(forecast, "actual_spend", "predicted_spend")


def test_contributions_and_baseline_sum_to_served_probability(result):
    explanations = result("explain_customer_scores")
    per_customer = explanations.groupby("customer_id")
    served = result("score_customers").set_index("customer_id").sort_index().probability
    reconstructed = (
        per_customer.contribution.sum() + per_customer.typical_probability.first()
    )
    np.testing.assert_allclose(reconstructed, served, atol=1e-9)
    assert per_customer.position.agg(sorted).tolist() == [[1, 2, 3, 4, 5]] * len(served)


def test_contributions_match_exact_shapley_values(spark, planted):
    forest = trees.fit_forest_classifier(planted, "label", trees=10)
    samples = [
        (1, 9, 1, 8, 2, 9, 0, 1, 0),
        (2, 5, 5, 5, 5, 2, 0, 1, 0),
        (3, 0, 9, 0, 9, 0, 0, 1, 0),
    ]
    schema = dict.fromkeys(("customer_id", *PREDICTORS), "bigint")
    instance, baseline = samples[0], samples[1]
    orderings = list(permutations(range(1, 6)))

    def build_coalition_row(indices):
        return tuple(
            instance[idx] if idx in indices else baseline[idx] for idx in range(9)
        )

    coalition_rows = {
        build_coalition_row(ordering[:n]) for ordering in orderings for n in range(6)
    }
    scored = trees.with_probability(
        create_small_table(spark, coalition_rows, schema), forest
    )
    probs = {row[:-1]: row[-1] for row in rows(scored)}
    expected = dict.fromkeys(HISTORY_PREDICTORS, 0.0)
    for ordering in orderings:
        for n, idx in enumerate(ordering):
            gain = (
                probs[build_coalition_row(ordering[: n + 1])]
                - probs[build_coalition_row(ordering[:n])]
            )
            expected[HISTORY_PREDICTORS[idx - 1]] += gain / len(orderings)

    actual = explanation.explain(
        create_small_table(spark, samples, schema), forest
    ).where("customer_id = 1")
    assert dict(rows(actual, "factor", "contribution")) == pytest.approx(expected)
    assert sorted(rows(actual.where("position <= 2"), "factor", "effect")) == [
        ("days_since_prev_purchase", "lowers"),
        ("purchase_count", "raises"),
    ]


def test_permutation_importance_is_high_only_for_informative_features(
    planted, either_size
):
    is_test = xxhash64(*PREDICTORS) % 2 == 0
    forest = trees.fit_forest_classifier(planted.where(~is_test), "label", trees=20)
    ranking = explanation.permutation_importances(
        planted.where(is_test), forest, "label"
    )
    importances = dict(rows(ranking, "feature", "brier_increase"))
    assert (
        min(
            importances.pop("days_since_prev_purchase"),
            importances.pop("purchase_count"),
        )
        > 0.1
    )
    assert list(importances.values()) == pytest.approx([0] * 6, abs=0.01)


def test_model_is_independent_of_partitioning_and_round_trips_through_store(
    spark, planted
):
    forest = trees.fit_forest_classifier(planted, "label", trees=5)
    store = Store(spark)
    purchase.save_model(store, purchase.CLASSIFIER, forest)
    repartitioned_df = materialize(planted.repartition(7))
    expected = rows(trees.with_probability(planted, forest))
    assert (
        rows(trees.with_probability(planted, purchase.load_classifier(store)))
        == expected
    )
    refitted = trees.fit_forest_classifier(repartitioned_df, "label", trees=5)
    assert rows(trees.with_probability(planted, refitted)) == expected


def test_held_out_labels_do_not_leak_into_training(planted):
    """All training labels are 0 and all test labels are 1, so leakage gives a nonzero probability."""
    split = planted.withColumns(
        {"is_test": col("label") == 1, purchase.LABEL: col("label")}
    )
    scored = trees.with_probability(split, purchase.fit_classifier(split))
    assert rows(scored.select("probability").distinct()) == [(0.0,)]


def test_models_trained_on_edge_case_sales_score_edge_case_requests(spark, tmp_path):
    data_dir = write_shop_dataset(tmp_path / "in")
    out_dir = f"{tmp_path}/out"
    scored = prediction.score_requests(spark, data_dir, out_dir)
    valid_df = scored.where("is_valid").toPandas()
    assert len(valid_df) == sum(
        run_sql(data_dir, "encode_scoring_requests")["is_valid"].to_pylist()
    )
    assert (
        valid_df.probability.between(0, 1).all()
        and np.isfinite(valid_df.predicted_value).all()
    )
    tables = (
        read_input(spark, data_dir, name)
        for name in ("scoring_requests", "playbook_actions")
    )
    assert rows(stages.score(Store(spark, out_dir), *tables)) == rows(scored)


def test_permutation_importance_is_highest_for_purchase_count_and_negligible_for_is_weekend(
    result,
):
    importances = result("permutation_importances").set_index("feature").brier_increase
    assert sorted(importances.index) == sorted(PREDICTORS)
    assert (
        importances.idxmax() == "purchase_count"
        and abs(importances["is_weekend"]) < 0.005
    )


def test_candidate_matches_backtest_and_is_promoted_if_brier_score_is_lower(result):
    merged = assert_rows_match(
        result("promote_repurchase_model"), result("repurchase_backtest"), KEY_COLUMNS
    )
    assert (merged.candidate_probability == merged.probability).all()
    model_probs = merged[["current_probability", "candidate_probability"]]
    best_col = (model_probs.sub(merged.label, axis=0) ** 2).mean().idxmin()
    assert set(merged.promoted) == {best_col == "candidate_probability"}
    assert (merged.served_probability == merged[best_col]).all()


def test_promotion_is_atomic_requires_improvement_and_supports_rollback(
    spark, tiny_dir, planted
):
    store = Store(spark)
    events = Inputs(spark, tiny_dir).purchases()
    constant_model = trees.fit_forest_classifier(
        planted.where("label = 1"), "label", trees=1
    )
    purchase.save_model(store, purchase.CLASSIFIER, constant_model)
    with failing_at(COMMITS_DIR):
        release.promote(store, events)
    assert purchase.load_classifier(store).getNumTrees == 1
    assert release.promote(store, events).first().promoted
    previous_version = store.read("promotion_decision").first().challenged
    assert not release.promote(store, events).first().promoted
    assert purchase.load_classifier(store).getNumTrees == 100
    purchase.restore_classifier(store, previous_version)
    assert purchase.load_classifier(store).getNumTrees == 1


def test_trees_are_limited_only_by_depth_and_independent_of_session_config(spark):
    feature_exprs = (
        f"pmod(xxhash64(id, {n}), 100) AS {name}" for n, name in enumerate(PREDICTORS)
    )
    noise_df = materialize(
        spark.range(30_000).selectExpr(*feature_exprs, "pmod(hash(id), 2) AS label")
    )

    def fit_forest(depth):
        return trees.fit_forest_classifier(noise_df, "label", trees=2, max_depth=depth)

    deep_forest = fit_forest(15)
    assert deep_forest.totalNumNodes > 2 * 2000 > fit_forest(10).totalNumNodes
    with settings(
        spark, {"spark.sql.shuffle.partitions": 4, "spark.sql.files.minPartitionNum": 1}
    ):
        refitted = fit_forest(15)
    assert (
        refitted.toDebugString.split("\n")[1:]
        == deep_forest.toDebugString.split("\n")[1:]
    )


def test_scoring_uses_saved_models_without_retraining(
    spark, tiny_dir, planted, monkeypatch
):
    store = Store(spark)
    classifier = trees.fit_forest_classifier(planted, "label", trees=3, max_depth=2)
    regressor = trees.fit_boosted_regressor(planted, "prev_total_price", stages=5)
    purchase.save_model(store, purchase.CLASSIFIER, classifier)
    purchase.save_model(store, purchase.REGRESSOR, regressor)
    versions_before = store.versions("*_model")
    monkeypatch.setattr(trees, "_fit", lambda *_: pytest.fail("A model was fitted."))
    prediction.score_requests(spark, tiny_dir, store.root)
    scored = prediction.score_customers(spark, tiny_dir, store.root)
    features_df = scored.select("customer_id", *PREDICTORS)
    in_memory_scores = purchase.PurchaseModels(classifier, regressor).score(features_df)
    assert rows(scored) == rows(in_memory_scores, *scored.columns)
    assert (
        not store.read("request_cards")
        .where("expected_value_label LIKE '$%'")
        .isEmpty()
    )

    monkeypatch.setattr(purchase, "fit_classifier", lambda *_: classifier)
    monkeypatch.setattr(purchase, "fit_regressor", lambda *_: regressor)
    with failing_at(purchase.REGRESSOR, after_commit=True):
        prediction.train_purchase_models(spark, tiny_dir, store.root)
    assert store.versions("*_model") == versions_before


def test_untrained_model_is_flagged_and_does_not_overwrite_fitted_model(
    spark, tmp_path, planted, caplog
):
    data_dir = write_shop_dataset(
        tmp_path, invoice_lines=[make_invoice_line("1", 1, "2021-01-01")]
    )
    store = Store(spark)
    forest = trees.fit_forest_classifier(planted, "label", trees=2)
    purchase.save_model(store, purchase.CLASSIFIER, forest)
    prediction.train_purchase_models(spark, data_dir, store.root)
    models = purchase.PurchaseModels.load(store)
    assert (
        models.classifier.getNumTrees == 2
        and models.regressor == trees.UntrainedModel()
    )
    assert store.note(purchase.REGRESSOR) == "untrained"
    assert "'next_value_model' is untrained" in caplog.text
