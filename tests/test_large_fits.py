"""Test histogram-based tree ensembles against their MLlib equivalents."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col

from tests.support import rows, settings
from tillsight.models import histograms, purchase, trees
from tillsight.session import TASK_ROWS_KEY
from tillsight.sources.schemas import PREDICTORS
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store
from tillsight.sources.tables import create_small_table


@pytest.fixture(scope="module")
def cases(spark):
    """Return noisy samples with low-cardinality features, so each value gets its own bin."""
    rng = np.random.default_rng(0)
    values = rng.integers(0, 20, (12_000, 8)).astype(float)
    label = rng.random(len(values)) < (values[:, 0] + values[:, 4]) / 38
    amount = values[:, 1] * values[:, 2] + rng.normal(0, 20, len(values))
    schema = dict.fromkeys((*PREDICTORS, "label", "amount"), "double")
    return materialize(
        create_small_table(spark, np.c_[values, label, amount].tolist(), schema)
    )


def fit_as_large_dataset(fit_fn, df, *args, **kwargs):
    with settings(
        df.sparkSession, {TASK_ROWS_KEY: "1000"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(Estimator, "fit", lambda *_: pytest.fail("Fitted row by row."))
        return fit_fn(df, *args, **kwargs)


def test_histogram_forest_matches_mllib_quality_and_is_independent_of_partitioning(
    spark, cases
):
    train_df = cases.where("month < 18")
    test_df = cases.where("month >= 18")

    def score_test_set(forest):
        return np.array(
            rows(trees.with_probability(test_df, forest), "label", "probability")
        )

    def compute_brier_score(forest):
        return np.mean(np.diff(score_test_set(forest)) ** 2)

    histogram_model = fit_as_large_dataset(
        trees.fit_forest_classifier, train_df, "label", max_depth=6
    )
    mllib_model = trees.fit_forest_classifier(train_df, "label", max_depth=6)
    purchase.save_model(store := Store(spark), purchase.CLASSIFIER, histogram_model)
    loaded_model = purchase.load_classifier(store)
    np.testing.assert_array_equal(
        score_test_set(loaded_model), score_test_set(histogram_model)
    )
    loaded_by_mllib = RandomForestClassificationModel.load(
        store.location(purchase.CLASSIFIER)
    )
    np.testing.assert_array_equal(
        score_test_set(loaded_by_mllib), score_test_set(histogram_model)
    )
    assert (
        loaded_model.getNumTrees == 100
        and max(tree.depth for tree in loaded_model.trees) == 6
    )
    assert compute_brier_score(histogram_model) == pytest.approx(
        compute_brier_score(mllib_model), abs=0.003
    )
    assert loaded_model.totalNumNodes == pytest.approx(
        mllib_model.totalNumNodes, rel=0.1
    )
    importances = histogram_model.featureImportances.toArray()
    np.testing.assert_allclose(importances, loaded_model.featureImportances.toArray())
    np.testing.assert_allclose(
        importances, mllib_model.featureImportances.toArray(), atol=0.04
    )
    repartitioned_df = materialize(train_df.repartition(7))
    refit_model = fit_as_large_dataset(
        trees.fit_forest_classifier, repartitioned_df, "label", max_depth=6
    )
    np.testing.assert_array_equal(
        score_test_set(refit_model), score_test_set(histogram_model)
    )


def test_histogram_boosting_matches_mllib_predictions_with_same_bins(cases):
    histogram_model = fit_as_large_dataset(
        trees.fit_boosted_regressor, cases, "amount", stages=22
    )
    mllib_model = trees.fit_boosted_regressor(cases, "amount", stages=22)
    actual, expected = (
        rows(trees.with_prediction(cases, m, "estimate"))
        for m in (histogram_model, mllib_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


def save_and_reload(spark, forest):
    purchase.save_model(store := Store(spark), purchase.CLASSIFIER, forest)
    return purchase.load_classifier(store)


@pytest.mark.parametrize("depth", [0, 11])
def test_reloaded_forest_vectorized_scoring_matches_mllib_exactly(
    spark, cases, monkeypatch, depth
):
    mllib_model = trees.fit_forest_classifier(cases, "label", trees=5, max_depth=depth)
    boundary_df = cases.union(cases.withColumns({p: col(p) + 0.5 for p in PREDICTORS}))
    expected = rows(trees.with_probability(boundary_df, mllib_model))
    monkeypatch.setattr(
        type(mllib_model), "transform", lambda *_: pytest.fail("Scored row by row.")
    )
    assert (
        rows(trees.with_probability(boundary_df, save_and_reload(spark, mllib_model)))
        == expected
    )


def test_reloaded_forest_with_finer_bins_preserves_scores(spark, cases):
    continuous_df = cases.withColumn(PREDICTORS[0], col("amount"))
    train_df = VectorAssembler(
        inputCols=list(PREDICTORS), outputCol="features"
    ).transform(continuous_df)
    mllib_model = RandomForestClassifier(
        numTrees=5, maxDepth=8, maxBins=500, seed=1
    ).fit(train_df)
    actual, expected = (
        trees.with_probability(continuous_df, f)
        for f in (save_and_reload(spark, mllib_model), mllib_model)
    )
    assert rows(actual) == rows(expected)


@pytest.fixture
def only_bitmaps(monkeypatch):
    """Remove the per-row bin array to force bitmap-based tree traversal."""

    class BitmapOnlyRows(histograms._Rows):
        def __init__(self, bins):
            super().__init__(bins)
            del self.flat

    monkeypatch.setattr(histograms, "_Rows", BitmapOnlyRows)


def random_tree(rng, depth):
    """Return a random, possibly unbalanced tree as (feature, threshold, left), and its deepest nodes."""
    left, level = [0], [0]
    for _ in range(depth):
        parents, level = [n for n in level if n == level[0] or rng.random() < 0.9], []
        for parent in parents:
            left[parent], children = len(left), [len(left), len(left) + 1]
            left, level = left + children, level + children
    is_leaf = np.array(left) == np.arange(len(left))
    threshold = np.where(
        is_leaf, histograms.NUM_BINS, rng.integers(0, 31, len(left))
    ).astype(np.uint8)
    return (rng.integers(0, 8, len(left)), threshold, np.array(left)), level


def traverse_tree(tree, depth, bins):
    (feature, threshold, left), node = tree, np.zeros(bins.shape[1], int)
    for _ in range(depth):
        node = left[node] + (
            bins[feature[node], np.arange(len(node))] > threshold[node]
        )
    return node


@pytest.mark.parametrize("depth", [0, 3, 8, 12])
@pytest.mark.parametrize("count", [0, 1, 65, 40_001])
def test_prediction_uses_bitmaps_for_upper_levels_and_matches_reference_traversal(
    request, depth, count
):
    if depth <= 8:
        request.getfixturevalue("only_bitmaps")
    rng = np.random.default_rng(depth)
    (tree, _), bins = random_tree(rng, depth), rng.integers(0, 32, (8, count), np.uint8)
    node_probs = np.arange(len(tree[0])) / 2**14
    actual = histograms.predict_forest_probability(
        [(*tree, np.c_[1 - node_probs, node_probs])], depth, bins
    )
    np.testing.assert_array_equal(actual, node_probs[traverse_tree(tree, depth, bins)])


@pytest.mark.parametrize("predictors", [7, 8])
def test_moment_histogram_processes_two_features_per_bincount(monkeypatch, predictors):
    rng = np.random.default_rng(0)
    calls = []
    original_bincount = np.bincount
    (feature, *rest), level = random_tree(rng, 2)
    tree = histograms.Tree(feature % predictors, *rest)
    bins = rng.integers(0, 32, (predictors, 5000), np.uint8)
    labels = rng.random(5000)
    expected = np.zeros((3, len(tree.left), predictors, 32))
    node = traverse_tree(tree[:3], 2, bins)
    for power, feature_idx in np.ndindex(3, predictors):
        np.add.at(
            expected[power, :, feature_idx],
            (node, bins[feature_idx]),
            (2 * labels) ** power,
        )
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or original_bincount(*args)
    )
    actual = histograms._build_moment_histogram(
        tree, len(level), 2, histograms.Block(0, bins, labels)
    )
    np.testing.assert_allclose(actual, expected[:, level], rtol=1e-12)
    assert len(calls) == 3 * 4


def test_forest_is_broadcast_once_across_scoring_batches(spark, cases, monkeypatch):
    forest = save_and_reload(
        spark, trees.fit_forest_classifier(cases, "label", trees=2, max_depth=2)
    )
    sc, calls = spark.sparkContext, []
    original_broadcast = sc.broadcast
    monkeypatch.setattr(
        sc, "broadcast", lambda value: calls.append(1) or original_broadcast(value)
    )
    models = purchase.PurchaseModels(forest, trees.UntrainedModel())
    batches = [
        rows(models.score(cases.where(f"month = {month}"))) for month in range(3)
    ]
    assert sorted(sum(batches, [])) == sorted(
        rows(models.score(cases.where("month < 3")))
    )
    assert len(calls) == 1


@pytest.mark.parametrize("depth", [0, 5, 9])
def test_class_histograms_share_bitmaps_across_trees_and_count_all_bootstrap_rows(
    monkeypatch, depth
):
    rng = np.random.default_rng(depth)
    num_rows = 40_001
    indexed_chunks = []
    rows_cls = histograms._Rows
    monkeypatch.setattr(
        histograms, "_Rows", lambda bins: indexed_chunks.append(bins) or rows_cls(bins)
    )
    (tree, level), labels = random_tree(rng, depth), rng.integers(0, 2, num_rows)
    bins = rng.integers(0, 32, (8, num_rows), np.uint8)
    candidate_features = rng.integers(0, 8, (len(level), 2))
    node = traverse_tree(tree, depth, bins) - level[0]
    broadcast_trees = SimpleNamespace(
        value=dict.fromkeys(range(3), (*tree, candidate_features))
    )
    tree_histograms = dict(
        histograms._build_class_histograms(
            broadcast_trees, depth, 7, histograms.Block(0, bins, labels)
        )
    )
    assert (
        len(tree_histograms) == 3
        and sum(chunk.shape[1] for chunk in indexed_chunks) == num_rows
    )
    for tree_id, compressed in tree_histograms.items():
        draws = np.random.default_rng([7, 1, tree_id, 0]).integers(
            2**16, size=num_rows, dtype="uint16"
        )
        expected = np.zeros((2, len(level), 2, 32), np.uint32)
        row_idx = np.flatnonzero(node >= 0)
        for slot in range(2):
            cells = (
                labels[row_idx],
                node[row_idx],
                slot,
                bins[candidate_features[node[row_idx], slot], row_idx],
            )
            np.add.at(expected, cells, histograms._POISSON_LOOKUP[draws[row_idx]])
        assert (
            pa.decompress(compressed, expected.nbytes, "zstd", asbytes=True)
            == expected.tobytes()
        )
