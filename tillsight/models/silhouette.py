"""Euclidean silhouette scores, estimated in time linear in the number of customers.

The exact score needs all pairwise distances, and MLlib's faster method uses squared distances,
which rank clusterings differently. Instead, a bounded random sample of points (anchors) from each
cluster is scored exactly against all customers. Every customer also gets a cheap approximate score
from the cluster means and variances, and a regression on that score corrects the anchors' mean for
sampling error. The remaining error is a few thousandths, and zero for a cluster small enough to be
sampled in full.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillsight.models.blocks import (
    as_matrix,
    filter_blocks,
    membership_matrix,
    squared_distances,
    sum_over_blocks,
)
from tillsight.models.kmeans import Clustering
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

ANCHORS_PER_CLUSTER = 1000

# A task holds one sum per anchor and cluster; anchors are split into rounds to fit this limit.
MAX_SUMS_PER_ROUND = 2_000_000

# Number of anchors compared with a block at a time; keeps the distance matrix in the CPU cache.
_ANCHOR_CHUNK_SIZE = 64


@dataclass(frozen=True, eq=False)
class Silhouette:
    """Mean silhouette score per cluster and across all customers."""

    per_cluster: np.ndarray
    overall: float


def silhouettes(
    points: DataFrame,
    clusterings: Sequence[Clustering],
    anchors: int = ANCHORS_PER_CLUSTER,
) -> list[Silhouette]:
    """Score clusterings of two or more non-empty clusters, sampling ``anchors`` per cluster.

    The sample size per cluster does not shrink as clusters are added; more rounds are run instead.
    """
    sizes = np.concatenate([clustering.sizes for clustering in clusterings])
    turns = math.ceil(
        np.minimum(sizes, anchors).sum() * len(sizes) / MAX_SUMS_PER_ROUND
    )
    round_scores = (
        _score_round(points, clusterings, anchors, i, turns) for i in range(turns)
    )
    return list(map(_estimate_silhouette, clusterings, zip(*round_scores, strict=True)))


@dataclass(frozen=True, eq=False)
class _RoundScores:
    """Anchor labels, exact and approximate scores, and each cluster's mean approximate score."""

    labels: np.ndarray
    exact: np.ndarray
    rough: np.ndarray
    rough_means: np.ndarray


def _score_round(
    points: DataFrame,
    clusterings: Sequence[Clustering],
    anchors: int,
    round_index: int,
    turns: int,
) -> list[_RoundScores]:
    """Collect one round's anchors, then score them against all points in a second pass."""
    sampling_params = [
        (clustering.centres, anchors / clustering.sizes) for clustering in clusterings
    ]

    def is_round_anchor(block: np.ndarray) -> np.ndarray:
        in_round = (block[:, -1] * 2**53).astype(np.int64) % turns == round_index
        return in_round & np.any(
            [_is_anchor(block, *params) for params in sampling_params], axis=0
        )

    sample = as_matrix(filter_blocks(points, is_round_anchor).toArrow())

    def compute_totals(block: np.ndarray) -> np.ndarray:
        return _totals_per_cluster(block[:, :-1], sample[:, :-1], clusterings)

    def score_anchors(
        clustering: Clustering, params: tuple, sums: np.ndarray
    ) -> _RoundScores:
        is_anchor = _is_anchor(sample, *params)
        vectors = sample[is_anchor, :-1]
        labels = _assign_clusters(vectors, clustering.centres)
        exact = _exact_scores(labels, sums[1:][is_anchor], clustering.sizes)
        approx = _approximate_scores(vectors, labels, clustering)
        return _RoundScores(labels, exact, approx, sums[0] / clustering.sizes)

    ends = np.cumsum([len(clustering.centres) for clustering in clusterings])
    totals = sum_over_blocks(points, compute_totals, (len(sample) + 1, int(ends[-1])))
    return list(
        map(
            score_anchors,
            clusterings,
            sampling_params,
            np.split(totals, ends[:-1], axis=1),
        )
    )


def _assign_clusters(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(vectors, centres).argmin(axis=0)


def _is_anchor(
    points: np.ndarray, centres: np.ndarray, sampling_rates: np.ndarray
) -> np.ndarray:
    return points[:, -1] < sampling_rates[_assign_clusters(points[:, :-1], centres)]


def _approximate_scores(
    vectors: np.ndarray, labels: np.ndarray, clustering: Clustering
) -> np.ndarray:
    """Approximate silhouettes using RMS distances derived from cluster means and variances."""
    rms_distances = np.sqrt(
        squared_distances(vectors, clustering.means).T + clustering.variances
    )
    return _exact_scores(labels, rms_distances * clustering.sizes, clustering.sizes)


def _totals_per_cluster(
    vectors: np.ndarray, anchors: np.ndarray, clusterings: Sequence[Clustering]
) -> np.ndarray:
    """Return a column per cluster: its approximate score sum, then each anchor's distance sum."""
    memberships, approx_sums = [], []
    for clustering in clusterings:
        labels = _assign_clusters(vectors, clustering.centres)
        memberships.append(membership_matrix(labels, len(clustering.centres)))
        approx_sums.append(
            memberships[-1] @ _approximate_scores(vectors, labels, clustering)
        )
    in_cluster = np.vstack(memberships).T

    # |a - v|^2 = -2 a.v + |a|^2 + |v|^2, arranged as a single matrix product.
    left = np.c_[-2 * anchors, np.square(anchors).sum(axis=1), np.ones(len(anchors))]
    right = np.c_[vectors, np.ones(len(vectors)), np.square(vectors).sum(axis=1)].T
    rows = [np.concatenate(approx_sums)]
    for start in range(0, len(anchors), _ANCHOR_CHUNK_SIZE):
        squared = left[start : start + _ANCHOR_CHUNK_SIZE] @ right
        rows.append(np.sqrt(np.abs(squared, out=squared), out=squared) @ in_cluster)
    return np.vstack(rows)


def _exact_scores(
    labels: np.ndarray, distance_sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouettes from each point's distance sums per cluster; singletons score 0."""
    is_own_cluster = labels[:, None] == np.arange(len(sizes))
    num_other_members = sizes[labels] - 1
    within = distance_sums[is_own_cluster] / np.maximum(num_other_members, 1)
    between = np.where(is_own_cluster, np.inf, distance_sums / sizes).min(axis=1)
    denominator = np.maximum(within, between)
    is_defined = (num_other_members > 0) & (denominator > 0)
    return np.divide(
        between - within, denominator, out=np.zeros(len(labels)), where=is_defined
    )


def _estimate_silhouette(
    clustering: Clustering, turns: Sequence[_RoundScores]
) -> Silhouette:
    labels, exact, approx = np.hstack(
        [(scores.labels, scores.exact, scores.rough) for scores in turns]
    )
    means = np.array(
        [
            _corrected_mean(
                exact[labels == label], approx[labels == label], approx_mean
            )
            for label, approx_mean in enumerate(turns[0].rough_means)
        ]
    )
    return Silhouette(means, float(np.average(means, weights=clustering.sizes)))


def _corrected_mean(
    exact: np.ndarray, approx: np.ndarray, approx_population_mean: float
) -> float:
    deviations = approx - approx.mean()
    sum_of_squares = deviations @ deviations
    slope = deviations @ exact / sum_of_squares if sum_of_squares > 1e-12 else 0.0
    return float(
        np.clip(exact.mean() + slope * (approx_population_mean - approx.mean()), -1, 1)
    )
