"""Distributed level-wise training of tree ensembles from histograms of binned features.

The algorithm follows MLlib: 32 bins, Poisson bootstrap, Gini or variance gain, one pass per level.
However, MLlib stores an integer per row and tree and shuffles an object per node and task. Here a
row is one byte per feature plus its label, and a task emits one array per tree. The driver holds
only the trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, Row

from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_BINS = 32

# As in MLlib, bin edges are estimated from a sample of this size; histograms still use all rows.
_EDGE_SAMPLE_ROWS = 10_000

# Rows per tree traversal chunk, small enough to fit in the CPU cache.
_CHUNK_ROWS = 32_768

# The top levels of a tree have few nodes, so bitmap traversal (64 rows per word) is faster there.
_BITMAP_LEVELS = 8

# Boosting re-caches its residuals after this many stages, so each pass applies only a few trees.
_STAGES_PER_CACHE = 10

# Inverse CDF lookup table mapping a uniform 16-bit integer to a Poisson(1) count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class Block(NamedTuple):
    """The binned rows of one partition; ``bins`` has shape (features, rows)."""

    number: int
    bins: np.ndarray
    labels: np.ndarray


class Tree(NamedTuple):
    """Node arrays in level order. Bins above ``cut`` go to ``left + 1``; a leaf points to itself."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray | None = None
    stats: np.ndarray | None = None


def gini(counts: np.ndarray) -> np.ndarray:
    """Compute Gini impurity from the two class counts along the first axis."""
    return 2 * counts[0] * counts[1] / np.maximum(counts[0] + counts[1], 1) ** 2


def variance(moments: np.ndarray) -> np.ndarray:
    """Compute variance impurity from the count, sum and sum of squares along the first axis."""
    count = np.maximum(moments[0], 1)
    return (moments[2] - moments[1] ** 2 / count) / count


def compute_bin_edges(
    df: DataFrame, feature_cols: Sequence[str], sample_key: Column
) -> list[np.ndarray]:
    """Return the upper edges of approximately equal-frequency bins for each feature."""
    sample = (
        df.orderBy(sample_key).limit(_EDGE_SAMPLE_ROWS).select(*feature_cols).collect()
    )
    return [_edges_from_sample(values) for values in np.array(sample, float).T]


def _edges_from_sample(sample: np.ndarray) -> np.ndarray:
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= NUM_BINS:
        return midpoints
    cum_counts, edge_indices = np.cumsum(counts), []
    for i in range(len(midpoints)):
        target = (len(edge_indices) + 1) * len(sample) / NUM_BINS
        if abs(cum_counts[i] - target) < abs(cum_counts[i + 1] - target):
            edge_indices.append(i)
    return midpoints[edge_indices]


def assign_bins(columns: Sequence[pa.Array], edges: list[np.ndarray]) -> np.ndarray:
    """Return bin indices with shape (features, rows). Upper bin edges are inclusive."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    )
    if np.isnan(values).any():
        raise ValueError("Predictors must not be null or NaN.")
    return np.array(list(map(np.searchsorted, edges, values)), np.uint8)


@contextmanager
def binned(examples: DataFrame, edges: list[np.ndarray]) -> Iterator[RDD]:
    """Yield a persisted RDD with one ``Block`` per partition. The label must be the last column."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = assign_bins(batch.columns[:-1], edges)
            labels = batch.columns[-1].to_numpy(zero_copy_only=False)
            if not np.isfinite(labels).all():
                raise ValueError("Labels must be finite and not null.")
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def build_block(partition_id: int, encoded_rows: Iterable[Row]) -> Iterator[Block]:
        if rows := list(encoded_rows):
            bins = [
                np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1)
                for row in rows
            ]
            labels = [np.frombuffer(row.labels) for row in rows]
            yield Block(partition_id, np.hstack(bins), np.hstack(labels))

    encoded_df = examples.mapInArrow(encode_batches, "bins binary, labels binary")
    blocks = encoded_df.rdd.mapPartitionsWithIndex(build_block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _create_leaves(start_id: int, count: int) -> Tree:
    node_ids = np.arange(start_id, start_id + count, dtype=np.int32)
    return Tree(
        np.zeros(count, np.int16),
        np.full(count, NUM_BINS, np.uint8),
        node_ids,
        np.zeros(count),
    )


def _find_best_splits(
    histogram: np.ndarray,
    feature_subsets: np.ndarray,
    impurity: Callable,
    size: Callable,
) -> tuple[np.ndarray, ...]:
    """Return the feature, threshold, gain and child statistics of each node's best split.

    The histogram axes are (statistic, node, index into the node's feature subset, bin).
    """
    left = histogram.cumsum(axis=-1, dtype=float).reshape(*histogram.shape[:2], -1)
    total = left[:, :, -1:]
    right = total - left
    child_impurity = sum(
        size(child) / size(total).clip(1) * impurity(child) for child in (left, right)
    )
    gains = np.where(
        (size(left) > 0) & (size(right) > 0), impurity(total) - child_impurity, 0
    )
    nodes = np.arange(len(gains))
    best = gains.argmax(axis=1)
    child_stats = left[:, nodes, best].T, right[:, nodes, best].T
    return (
        feature_subsets[nodes, best // NUM_BINS],
        best % NUM_BINS,
        gains[nodes, best],
        np.stack(child_stats, axis=1),
    )


def _apply_splits(tree: Tree, splits: tuple[np.ndarray, ...]) -> tuple[Tree, int]:
    """Split last-level nodes with positive gain; return the new tree and its new level's width."""
    feature, threshold, gain, child_stats = splits
    num_nodes = len(tree.left)
    to_split = np.flatnonzero(gain > 0)
    stats = child_stats.sum(axis=1) if tree.stats is None else tree.stats
    new_tree = Tree(
        *map(
            np.concatenate,
            zip(
                tree[:4], _create_leaves(num_nodes, 2 * len(to_split))[:4], strict=True
            ),
        ),
        np.concatenate([stats, child_stats[to_split].reshape(-1, stats.shape[1])]),
    )
    parents = num_nodes - len(gain) + to_split
    new_tree.feature[parents], new_tree.cut[parents] = (
        feature[to_split],
        threshold[to_split],
    )
    new_tree.left[parents], new_tree.gain[parents] = (
        num_nodes + 2 * np.arange(len(to_split)),
        gain[to_split],
    )
    return new_tree, 2 * len(to_split)


class _Rows:
    """Binned rows with precomputed threshold bitmaps, reusable across trees."""

    def __init__(self, bins: np.ndarray) -> None:
        self.predictors, self.count = bins.shape
        self.flat = bins.T.ravel()
        padded = np.pad(bins, ((0, 0), (0, -self.count % 64)))
        bitmaps = [
            np.packbits(padded > threshold, axis=1) for threshold in range(NUM_BINS + 1)
        ]
        self.above = np.ascontiguousarray(np.vstack(bitmaps)).view(np.uint64)


class _TreeTraversal:
    """A precomputed traversal of a tree's first ``depth`` levels, reusable across row chunks."""

    def __init__(self, tree: Tree, depth: int, num_features: int) -> None:
        self.tree = tree = Tree(
            tree.feature.astype(np.intp), tree.cut, tree.left.astype(np.intp)
        )
        self.single_steps = max(depth - _BITMAP_LEVELS, 0)
        # Bit n of an index into ``end_nodes`` is set if that path branches right at level n.
        self.questions = []
        end_nodes = np.zeros(1, np.intp)
        for _ in range(depth - self.single_steps):
            self.questions.append(
                tree.cut[end_nodes].astype(np.intp) * num_features
                + tree.feature[end_nodes]
            )
            left = tree.left[end_nodes]
            end_nodes = np.concatenate([left, left + (left != end_nodes)])
        self.ends = end_nodes

    def nodes(self, rows: _Rows, row_indices: np.ndarray) -> np.ndarray:
        """Return the node reached by each row in ``row_indices``."""
        masks = np.empty((len(self.ends), rows.above.shape[1]), np.uint64)
        masks[0], path = ~np.uint64(0), np.zeros(rows.count, np.uint8)
        for bitmap_indices in self.questions:
            width = len(bitmap_indices)
            left = masks[:width]
            right = masks[width : 2 * width]
            rows.above.take(bitmap_indices, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            is_above = np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=rows.count
            )
            path += is_above * width
        tree = self.tree
        node = self.ends.take(path.take(row_indices))
        for _ in range(self.single_steps):
            bin_values = rows.flat.take(
                row_indices * rows.predictors + tree.feature.take(node)
            )
            node = tree.left.take(node) + (bin_values > tree.cut.take(node))
        return node


def _split_into_chunks(bins: np.ndarray) -> list[tuple[slice, _Rows]]:
    row_slices = (
        slice(start, start + _CHUNK_ROWS)
        for start in range(0, bins.shape[1], _CHUNK_ROWS)
    )
    return [(row_slice, _Rows(bins[:, row_slice])) for row_slice in row_slices]


def predict_forest_probability(
    forest: list[tuple[np.ndarray, ...]], depth: int, bins: np.ndarray
) -> np.ndarray:
    """Predict the class 1 probability from per-tree (feature, cut, left, class probabilities)."""
    chunks = _split_into_chunks(bins)
    votes = np.zeros((bins.shape[1], 2))
    row_indices = np.arange(_CHUNK_ROWS)
    for *tree, class_probs in forest:
        traversal = _TreeTraversal(Tree(*tree), depth, len(bins))
        for row_slice, rows in chunks:
            votes[row_slice] += class_probs.take(
                traversal.nodes(rows, row_indices[: rows.count]), axis=0
            )
    return votes[:, 1] / votes.sum(axis=1)


def _build_class_histograms(
    growing: Broadcast, level: int, seed: int, block: Block
) -> Iterator[tuple[int, bytes]]:
    """Yield each tree's compressed last-level histogram for its bootstrap sample of the block."""
    chunks = _split_into_chunks(block.bins)
    labels = block.labels.astype(np.intp)
    if ((labels != block.labels) | (labels < 0) | (labels > 1)).any():
        raise ValueError("Labels must be 0 or 1.")
    for tree_id, (feature, threshold, left, feature_subsets) in growing.value.items():
        rng = np.random.default_rng([seed, 1, tree_id, block.number])
        weights = _POISSON_LOOKUP.take(
            rng.integers(2**16, size=len(labels), dtype=np.uint16)
        )
        traversal = _TreeTraversal(
            Tree(feature, threshold, left), level, len(block.bins)
        )
        # Rows that reached a leaf at an earlier level go to dummy slot 0, which is dropped below.
        node_offset = len(left) - len(feature_subsets) - 1
        width = len(feature_subsets) + 1
        subset_size = feature_subsets.shape[1]
        node_slots = np.maximum(np.arange(len(left)) - node_offset, 0)
        offsets = np.vstack([feature_subsets[:1], feature_subsets])[
            node_slots
        ].T.astype(np.intp, order="C")
        sample_weights = np.empty(np.count_nonzero(weights))
        cursor = 0
        cells = np.empty((subset_size, len(sample_weights)), np.intp)
        for row_slice, rows in chunks:
            sampled = np.flatnonzero(weights[row_slice] > 0)
            node = traversal.nodes(rows, sampled)
            row_starts = sampled * rows.predictors
            base_cell = (
                labels[row_slice].take(sampled) * width + node_slots.take(node)
            ) * NUM_BINS
            out_slice = slice(cursor, cursor + len(sampled))
            cursor = cursor + len(sampled)
            sample_weights[out_slice] = weights[row_slice].take(sampled)
            for offset, feature_cells in zip(offsets, cells, strict=True):
                np.add(
                    base_cell,
                    rows.flat.take(row_starts + offset.take(node)),
                    out=feature_cells[out_slice],
                )
        counts = np.empty((2, len(feature_subsets), subset_size, NUM_BINS), np.uint32)
        for i in range(subset_size):
            flat_counts = np.bincount(cells[i], sample_weights, 2 * width * NUM_BINS)
            counts[:, :, i] = flat_counts.reshape(2, width, NUM_BINS)[:, 1:]
        yield tree_id, pa.compress(counts.ravel().data, "zstd", asbytes=True)


def _choose_splits(
    growing: Broadcast, counted: tuple[int, Iterable[bytes]]
) -> tuple[int, tuple]:
    tree_id, compressed_histograms = counted
    *_, feature_subsets = growing.value[tree_id]
    total = np.zeros((2, *feature_subsets.shape, NUM_BINS), np.int64)
    for compressed in compressed_histograms:
        counts = np.frombuffer(
            pa.decompress(compressed, 4 * total.size, "zstd"), np.uint32
        )
        total += counts.reshape(total.shape)
    return tree_id, _find_best_splits(
        total, feature_subsets, gini, lambda counts: counts[0] + counts[1]
    )


def fit_forest(
    blocks: RDD,
    num_features: int,
    subset_size: int,
    trees: int,
    max_depth: int,
    seed: int,
) -> list[Tree]:
    """Fit classification trees on bootstrap samples, sampling ``subset_size`` features per node."""
    seed %= 2**64
    forest = [_create_leaves(0, 1)] * trees
    rng = np.random.default_rng(seed)
    widths = dict.fromkeys(range(trees), 1)

    def with_feature_subsets(tree_id: int) -> tuple[np.ndarray, ...]:
        feature_subsets = rng.random((widths[tree_id], num_features)).argsort(axis=1)[
            :, :subset_size
        ]
        return *forest[tree_id][:3], feature_subsets.astype(np.int16)

    for level in range(max_depth):
        if not any(widths.values()):
            break
        active_trees = blocks.context.broadcast(
            {i: with_feature_subsets(i) for i in widths if widths[i]}
        )
        best_splits = (
            blocks.flatMap(partial(_build_class_histograms, active_trees, level, seed))
            .groupByKey(min(trees, blocks.getNumPartitions()))
            .map(partial(_choose_splits, active_trees))
        )
        for tree_id, splits in best_splits.collect():
            forest[tree_id], widths[tree_id] = _apply_splits(forest[tree_id], splits)
        active_trees.destroy()
    return forest


def _find_leaf_indices(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. For small trees, full-column comparisons beat traversal."""
    node = np.zeros(bins.shape[1], np.min_scalar_type(len(tree.left)))
    for parent, left in enumerate(tree.left.tolist()):
        if left != parent:
            is_above = bins[tree.feature[parent]] > tree.cut[parent]
            node += (node == parent) * (is_above + node.dtype.type(left - parent))
    return node


def _compute_residuals(stages: list[tuple[Tree, float]], block: Block) -> Block:
    """Return the block with the weighted predictions of ``stages`` subtracted from its labels."""
    labels = block.labels.copy()
    for tree, weight in stages:
        labels -= (weight * tree.stats[:, 1] / tree.stats[:, 0]).take(
            _find_leaf_indices(tree, block.bins)
        )
    return block._replace(labels=labels)


def _build_moment_histogram(
    tree: Tree, width: int, scale: float, block: Block
) -> np.ndarray:
    """Build the last-level histogram of count, sum and sum of squares of the scaled labels.

    Features are processed in pairs by taking the marginals of their joint histogram.
    """
    target = scale * block.labels
    num_nodes = len(tree.left)
    index_dtype = np.min_scalar_type(num_nodes * NUM_BINS**2)
    powers = (None, target, target**2)
    base_cell = _find_leaf_indices(tree, block.bins).astype(index_dtype) * NUM_BINS
    moments = np.empty((len(powers), num_nodes, len(block.bins), NUM_BINS))
    for first in range(0, len(block.bins), 2):
        second = min(first + 1, len(block.bins) - 1)
        cells = (
            (base_cell + block.bins[first]) * NUM_BINS + block.bins[second]
        ).astype(np.intp)
        for moment, power in zip(moments, powers, strict=True):
            joint = np.bincount(cells, power, num_nodes * NUM_BINS**2).reshape(
                num_nodes, NUM_BINS, NUM_BINS
            )
            moment[:, first], moment[:, second] = joint.sum(axis=2), joint.sum(axis=1)
    return moments[:, -width:]


def fit_boosted_trees(
    blocks: RDD, num_features: int, stages: int, max_depth: int, learning_rate: float
) -> list[tuple[Tree, float]]:
    """Fit gradient-boosted regression trees and return (tree, weight) pairs.

    The first tree is fitted to the labels and each later tree to twice the residuals.
    """
    ensemble, cached_stage, cached_rdds = [], 0, []
    try:
        for stage in range(stages):
            if stage - cached_stage == _STAGES_PER_CACHE:
                blocks, cached_stage = (
                    blocks.map(partial(_compute_residuals, ensemble[cached_stage:])),
                    stage,
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            residuals = blocks.map(partial(_compute_residuals, ensemble[cached_stage:]))
            tree, width = _create_leaves(0, 1), 1
            for _ in range(max_depth):
                histograms = residuals.map(
                    partial(_build_moment_histogram, tree, width, 2 if stage else 1)
                )
                feature_subsets = np.tile(np.arange(num_features), (width, 1))
                splits = _find_best_splits(
                    histograms.reduce(np.add), feature_subsets, variance, lambda m: m[0]
                )
                tree, width = _apply_splits(tree, splits)
                if not width:
                    break
            ensemble.append((tree, learning_rate if stage else 1.0))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return ensemble
