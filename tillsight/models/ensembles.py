"""Histogram-based tree ensembles that are saved in the MLlib model format."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tillsight.models import histograms
from tillsight.models.histograms import Tree, assign_bins, predict_forest_probability
from tillsight.sources import filesystem, scratch
from tillsight.sources.tables import create_small_table

_TREE_METADATA_SCHEMA = {"treeID": "int", "metadata": "string", "weights": "double"}

Scorer = Callable[[Sequence[str]], Column]


def _build_scorer(
    spark: SparkSession, edges: list[np.ndarray], trees: list[Tree], depth: int
) -> Scorer:
    """Broadcast binary classification trees and return a scorer for the probability of class 1."""
    normalised_trees = [
        (*tree[:3], tree.stats / tree.stats.sum(axis=1)[:, None]) for tree in trees
    ]
    broadcast_trees = spark.sparkContext.broadcast(normalised_trees)

    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(
            predict_forest_probability(
                broadcast_trees.value, depth, assign_bins(columns, edges)
            )
        )

    score_udf = arrow_udf(score, "double")
    return lambda predictors: score_udf(
        *(col(name).cast("double") for name in predictors)
    )


@dataclass(frozen=True, eq=False)
class Forest:
    """A binary random forest classifier stored as flat arrays.

    Arrays are much faster to broadcast and traverse than node objects.
    """

    spark: SparkSession
    settings: RandomForestClassifier
    edges: list[np.ndarray]
    trees: list[Tree]

    @cached_property
    def probability(self) -> Scorer:
        """Scorer for the probability of class 1, bit-identical to the saved and reloaded forest."""
        return _build_scorer(
            self.spark, self.edges, self.trees, self.settings.getMaxDepth()
        )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's mean share of the per-tree impurity decrease, matching MLlib."""
        decreases = (
            np.bincount(
                tree.feature, tree.gain * tree.stats.sum(axis=1), len(self.edges)
            )
            for tree in self.trees
        )
        importances = sum(decrease / (decrease.sum() or 1) for decrease in decreases)
        return DenseVector(importances / (importances.sum() or 1))

    def save(self, folder: str) -> None:
        """Save the forest in the format read by ``RandomForestClassificationModel.load``."""
        nodes = []
        for tree in self.trees:
            counts = tree.stats.T
            node_stats = (
                counts.argmax(axis=0),
                counts.sum(axis=0),
                histograms.gini(counts),
            )
            nodes.append(_to_mllib_nodes(tree, self.edges, *node_stats))
        class_names = (
            f"classification.{k}ClassificationModel"
            for k in ("RandomForest", "DecisionTree")
        )
        _save_mllib_model(
            self.spark,
            folder,
            self.settings,
            *class_names,
            nodes,
            [1.0] * len(nodes),
            len(self.edges),
        )


@dataclass(frozen=True, eq=False)
class SavedForest:
    """A loaded MLlib forest that scores from flat arrays and delegates the rest to ``model``."""

    spark: SparkSession
    model: RandomForestClassificationModel
    edges: list[np.ndarray]
    flat_trees: list[Tree]

    def __getattr__(self, name: str) -> Any:
        return getattr(object.__getattribute__(self, "model"), name)

    @cached_property
    def probability(self) -> Scorer:
        """Scorer for the probability of class 1, bit-identical to ``model``."""
        return _build_scorer(
            self.spark, self.edges, self.flat_trees, self.model.getMaxDepth()
        )


def load_forest(
    spark: SparkSession, folder: str
) -> SavedForest | RandomForestClassificationModel:
    """Load a saved forest for scoring from flat arrays.

    Falls back to the plain MLlib model if it cannot be represented as a binned binary classifier.
    """
    model = RandomForestClassificationModel.load(folder)
    if model.numClasses != 2:
        return model
    node_data = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
    flat_nodes = node_data.selectExpr(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        "split.numCategories",
        "get(split.leftCategoriesOrThreshold, 0)",
        "impurityStats[0]",
        "impurityStats[1]",
    )
    nodes = flat_nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids, _, left, right, feature, num_categories, threshold, *counts = map(
        np.asarray, nodes.columns
    )
    stats = np.column_stack(counts)
    split_bin = np.full(len(tree_ids), histograms.NUM_BINS, np.uint8)
    edges = [
        np.unique(threshold[feature == index]) for index in range(model.numFeatures)
    ]
    if (
        num_categories.max() >= 0
        or max(map(len, edges)) >= histograms.NUM_BINS
        or not sum(counts).all()
    ):
        return model
    for index, feature_edges in enumerate(edges):
        split_bin[feature == index] = np.searchsorted(
            feature_edges, threshold[feature == index]
        )

    def build_flat_tree(rows: np.ndarray) -> Tree:
        # MLlib numbers nodes depth-first, whereas a ``Tree`` stores siblings at adjacent indices.
        parents = rows[left[rows] >= 0]
        order = np.r_[0, np.c_[left[parents], right[parents]].ravel()]
        rows = rows[order]
        left_child = np.argsort(order)[
            np.where(left[rows] >= 0, left[rows], order)
        ].astype(np.int32)
        return Tree(
            feature[rows].clip(0).astype(np.int16),
            split_bin[rows],
            left_child,
            stats=stats[rows],
        )

    rows_by_tree = np.split(
        np.arange(len(tree_ids)), np.flatnonzero(np.diff(tree_ids)) + 1
    )
    return SavedForest(spark, model, edges, list(map(build_flat_tree, rows_by_tree)))


def forest(
    settings: RandomForestClassifier, examples: DataFrame, edges: list[np.ndarray]
) -> Forest:
    """Fit a random forest using ``settings`` on feature columns followed by a 0/1 label."""
    with histograms.binned(examples, edges) as blocks:
        fitted_trees = histograms.fit_forest(
            blocks,
            len(edges),
            int(settings.getFeatureSubsetStrategy()),
            settings.getNumTrees(),
            settings.getMaxDepth(),
            settings.getSeed(),
        )
    pruned_trees = [
        _prune_tree(tree, tree.stats.argmax(axis=1)) for tree in fitted_trees
    ]
    return Forest(examples.sparkSession, settings, edges, pruned_trees)


def boosted(
    settings: GBTRegressor, examples: DataFrame, edges: list[np.ndarray]
) -> GBTRegressionModel:
    """Fit gradient-boosted trees using ``settings`` on feature columns followed by a target."""
    hyperparams = settings.getMaxIter(), settings.getMaxDepth(), settings.getStepSize()
    with histograms.binned(examples, edges) as blocks:
        trees, weights = zip(
            *histograms.fit_boosted_trees(blocks, len(edges), *hyperparams), strict=True
        )
    nodes = []
    for tree in trees:
        count, total, _ = moments = tree.stats.T
        nodes.append(
            _to_mllib_nodes(
                tree, edges, total / count, count, histograms.variance(moments)
            )
        )
    class_names = (
        f"regression.{kind}RegressionModel" for kind in ("GBT", "DecisionTree")
    )
    with scratch.step(spark := examples.sparkSession):
        folder = scratch.new_temp_path(spark, "model")
        _save_mllib_model(
            spark, folder, settings, *class_names, nodes, weights, len(edges)
        )
        return GBTRegressionModel.load(folder)


def _prune_tree(tree: Tree, prediction: np.ndarray) -> Tree:
    """Merge sibling leaves that have the same prediction, as MLlib does."""
    is_split = tree.left != np.arange(len(tree.left))
    while True:
        parents = np.flatnonzero(is_split)
        left = tree.left[parents]
        is_redundant = (
            ~is_split[left]
            & ~is_split[left + 1]
            & (prediction[left] == prediction[left + 1])
        )
        if not is_redundant.any():
            break
        is_split[parents[is_redundant]] = False
    retained_ids = np.sort(np.r_[0, left, left + 1])
    is_split, (feature, split_bin, left, gain, stats) = is_split[retained_ids], (
        field[retained_ids] for field in tree
    )
    left = np.searchsorted(retained_ids, np.where(is_split, left, retained_ids)).astype(
        np.int32
    )
    return Tree(
        feature,
        np.where(is_split, split_bin, histograms.NUM_BINS),
        left,
        gain * is_split,
        stats,
    )


def _to_mllib_nodes(
    tree: Tree,
    edges: list[np.ndarray],
    prediction: np.ndarray,
    count: np.ndarray,
    impurity: np.ndarray,
) -> pa.StructArray:
    """Convert a tree's nodes to MLlib's ``nodeData`` schema."""
    ids = np.arange(len(tree.left), dtype=np.int32)
    is_split = tree.left != ids
    edge_offsets = np.cumsum([0, *map(len, edges)])
    thresholds = np.concatenate(edges)[
        edge_offsets[tree.feature[is_split]] + tree.cut[is_split]
    ]

    def mask_leaves(values: np.ndarray | int) -> np.ndarray:
        return np.where(is_split, values, -1).astype(np.int32)

    def to_list_array(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(sizes)].astype(np.int32), values
        )

    def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return to_struct_array(
        id=ids,
        prediction=prediction.astype(float),
        impurity=impurity,
        impurityStats=to_list_array(
            np.full(len(ids), tree.stats.shape[1]), tree.stats.ravel()
        ),
        rawCount=count.astype(np.int64),
        gain=np.where(is_split, tree.gain, -1.0),
        leftChild=mask_leaves(tree.left),
        rightChild=mask_leaves(tree.left + 1),
        split=to_struct_array(
            featureIndex=mask_leaves(tree.feature),
            leftCategoriesOrThreshold=to_list_array(is_split, thresholds),
            numCategories=mask_leaves(-1),
        ),
    )


def _save_mllib_model(
    spark: SparkSession,
    folder: str,
    settings: Estimator,
    model_class: str,
    tree_class: str,
    nodes: Sequence[pa.StructArray],
    weights: Sequence[float],
    num_features: int,
) -> None:
    def build_metadata(name: str, uid: str, params: dict, **sizes: int) -> str:
        class_info = {
            "class": f"org.apache.spark.ml.{name}",
            "sparkVersion": spark.version,
        }
        instance_info = {
            "uid": uid,
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(class_info | instance_info | sizes)

    params = {param.name: value for param, value in settings.extractParamMap().items()}
    tree_params = {name: params[name] for name in ("impurity", "maxDepth")}
    sizes = {"numFeatures": num_features, "numClasses": 2, "numTrees": len(nodes)}
    tree_metadata = [
        (n, build_metadata(tree_class, f"tree_{n}", tree_params), w)
        for n, w in enumerate(weights)
    ]
    node_data = pa.concat_tables(
        pa.table({"treeID": np.full(len(tree), tree_id, np.int32), "nodeData": tree})
        for tree_id, tree in enumerate(nodes)
    )
    spark.createDataFrame(node_data.combine_chunks()).write.parquet(f"{folder}/data")
    create_small_table(spark, tree_metadata, _TREE_METADATA_SCHEMA).write.parquet(
        f"{folder}/treesMetadata"
    )
    model_metadata = build_metadata(model_class, settings.uid, params, **sizes)
    filesystem.write_text(spark, f"{folder}/metadata/part-00000", model_metadata)
