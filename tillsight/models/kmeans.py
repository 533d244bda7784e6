"""K-means that batches multiple initialisations into shared passes over the data.

Selecting the number of segments takes ten starts for each of nine values of k. MLlib would scan
the customers separately for every iteration of those 90 fits, and its DataFrame API cannot
warm-start from given centres. Here one distributed pass runs one iteration of all unconverged fits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillsight.functions.draws import SEED, uniform_hash
from tillsight.models.blocks import (
    as_matrix,
    argmax_over_blocks,
    membership_matrix,
    squared_distances,
    sum_over_blocks,
)
from tillsight.session import register_pickle_by_value
from tillsight.sources.schemas import SCALED_FEATURES

register_pickle_by_value(__name__)

NUM_STARTS = 10
MAX_ITERATIONS = 300
TOLERANCE = 1e-4

# Candidates sampled for each initial centre in greedy k-means++.
NUM_CANDIDATES = 4

_NUM_FEATURES = len(SCALED_FEATURES)


@dataclass(frozen=True, eq=False)
class Clustering:
    """Cluster centres with each cluster's size, vector sum and inertia."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    inertias: np.ndarray

    @classmethod
    def from_totals(cls, centres: np.ndarray, totals: np.ndarray) -> Clustering:
        """Build a clustering from the matrix returned by ``_compute_cluster_totals``."""
        return cls(centres, totals[:, 0], totals[:, 2:], totals[:, 1])

    @property
    def means(self) -> np.ndarray:
        """Each cluster's mean, or its current centre if the cluster is empty."""
        sizes = self.sizes[:, None]
        return np.divide(self.sums, sizes, out=self.centres.copy(), where=sizes > 0)

    @property
    def squared_moves(self) -> np.ndarray:
        """The squared distance from each centre to its cluster mean."""
        return np.square(self.means - self.centres).sum(axis=1)

    @property
    def variances(self) -> np.ndarray:
        """The mean squared distance of each cluster's members from their mean."""
        return self.moved_by(1.0).inertias / np.maximum(self.sizes, 1)

    @property
    def is_settled(self) -> bool:
        """Whether the fit converged: no empty clusters and an inertia reduction within tolerance."""
        inertia_reduction = self.sizes @ self.squared_moves
        return (
            self.sizes.all()
            and inertia_reduction <= TOLERANCE * self.inertias.sum() + 1e-12
        )

    def moved_by(self, fraction: float) -> Clustering:
        """Move each centre ``fraction`` of the way to its cluster mean without reassigning points."""
        centres = (1 - fraction) * self.centres + fraction * self.means
        reductions = fraction * (2 - fraction) * self.sizes * self.squared_moves
        return Clustering(
            centres, self.sizes, self.sums, np.maximum(self.inertias - reductions, 0.0)
        )

    def take(self, indices: np.ndarray) -> Clustering:
        """Select the clusters at ``indices``, in that order."""
        arrays = (self.centres, self.sizes, self.sums, self.inertias)
        return Clustering(*(array[indices] for array in arrays))

    def largest_first(self) -> Clustering:
        """Sort clusters by descending size, then by coordinates, for deterministic numbering."""
        return self.take(np.lexsort((*self.centres.T[::-1], -self.sizes)))


def as_points(features_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Select the clustering input: the scaled features, then a deterministic uniform value."""
    return features_df.select(
        *SCALED_FEATURES, uniform_hash(["customer_id"], seed).alias("draw")
    )


def _compute_cluster_totals(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute each cluster's size, inertia and vector sum; ties go to the first centre."""
    distances = squared_distances(vectors, centres)
    membership = membership_matrix(distances.argmin(axis=0), len(centres))
    inertias = (membership * distances).sum(axis=1)
    return np.column_stack([membership.sum(axis=1), inertias, membership @ vectors])


def evaluate_centres(
    points: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign points to their nearest centre for every set of centres in a single pass."""

    def compute_totals(block: np.ndarray) -> np.ndarray:
        vectors = np.asfortranarray(block[:, :_NUM_FEATURES])
        return np.vstack(
            [_compute_cluster_totals(vectors, centres) for centres in centre_sets]
        )

    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    totals = sum_over_blocks(
        points, compute_totals, (int(end_offsets[-1]), _NUM_FEATURES + 2)
    )
    return list(
        map(Clustering.from_totals, centre_sets, np.split(totals, end_offsets[:-1]))
    )


def refine(
    points: DataFrame,
    centres: np.ndarray,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[Clustering, int]:
    """Run Lloyd's algorithm until the total squared centre shift is at most ``tolerance``.

    Centre order is preserved, and empty clusters keep their centres. Returns the clustering and
    the number of iterations run.
    """
    for iteration in range(1, max_iterations + 1):
        (clustering,) = evaluate_centres(points, [centres])
        centres = clustering.means
        if clustering.squared_moves.sum() <= tolerance:
            break
    return clustering.moved_by(1.0), iteration


def distinct_vectors(points: DataFrame, limit: int) -> np.ndarray:
    """Return up to ``limit`` distinct feature vectors, selected deterministically."""
    distinct_df = points.select(*SCALED_FEATURES).distinct()
    return as_matrix(distinct_df.orderBy(*SCALED_FEATURES).limit(limit).toArrow())


def fit(
    points: DataFrame,
    k_values: Iterable[int],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Fit k-means on all standardised ``points`` and return the best of ``num_starts`` runs per k.

    No k may exceed the number of distinct vectors. Clusters are sorted by descending size.
    """
    k_values, rng = list(k_values), np.random.default_rng(seed)
    active_centre_sets = init_centres(
        points, [k for k in k_values for _ in range(num_starts)], rng
    )
    results: list[Clustering] = []
    for iteration in range(1, MAX_ITERATIONS + 1):
        clusterings = evaluate_centres(points, active_centre_sets)
        results += [
            c for c in clusterings if c.is_settled or iteration == MAX_ITERATIONS
        ]
        active_centre_sets = _update_centres(
            points, [c for c in clusterings if not c.is_settled], rng
        )
        if not active_centre_sets:
            break
    results.sort(key=lambda clustering: clustering.inertias.sum())
    return {
        k: next(c for c in results if len(c.centres) == k).largest_first()
        for k in k_values
    }


def init_centres(
    points: DataFrame, k_values: Sequence[int], rng: np.random.Generator
) -> list[np.ndarray]:
    """Run an independent greedy k-means++ initialisation on all points per entry of ``k_values``.

    All centre sets are built together. In each round, one pass samples candidates for the next
    centre of every set, and a second finds the candidate that minimises that set's inertia.
    """
    centre_sets = list(
        _sample_candidates(
            points, [np.empty((0, _NUM_FEATURES))] * len(k_values), 1, rng
        )
    )
    while pending := [i for i, k in enumerate(k_values) if len(centre_sets[i]) < k]:
        pending_sets = [centre_sets[i] for i in pending]
        sampled = _sample_candidates(points, pending_sets, NUM_CANDIDATES, rng)
        inertias = _compute_candidate_inertias(points, pending_sets, sampled)
        for i, candidates, best in zip(
            pending, sampled, inertias.argmin(axis=1), strict=True
        ):
            centre_sets[i] = np.vstack([centre_sets[i], candidates[best]])
    return centre_sets


def _min_squared_distances(
    vectors: np.ndarray, centres: np.ndarray
) -> np.ndarray | float:
    return squared_distances(vectors, centres).min(axis=0) if len(centres) else 1.0


def _sample_candidates(
    points: DataFrame,
    centre_sets: Sequence[np.ndarray],
    count: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample ``count`` vectors per centre set, weighted by squared distance to the nearest centre.

    Each sample is the point with the highest priority: its weight divided by an exponential
    variate. The variate is derived from the point's own random value, so the result does not
    depend on partitioning.
    """
    multipliers = (
        rng.integers(2**64, size=(len(centre_sets), count, 1), dtype=np.uint64) | 1
    )

    def sample_block(block: np.ndarray) -> np.ndarray:
        vectors = np.asfortranarray(block[:, :_NUM_FEATURES])
        hashes = (block[:, _NUM_FEATURES] * 2**53).astype(np.uint64)
        rows = []
        for centres, multiplier in zip(centre_sets, multipliers, strict=True):
            exp_variates = -np.log(((hashes * multiplier >> 12) + 0.5) / 2**52)
            priorities = _min_squared_distances(vectors, centres) / exp_variates
            rows.append(
                np.c_[priorities.max(axis=1), vectors[priorities.argmax(axis=1)]]
            )
        return np.vstack(rows)

    best = argmax_over_blocks(
        points, sample_block, (len(centre_sets) * count, 1 + _NUM_FEATURES)
    )
    return best[:, 1:].reshape(len(centre_sets), count, _NUM_FEATURES)


def _compute_candidate_inertias(
    points: DataFrame, centre_sets: Sequence[np.ndarray], candidates: np.ndarray
) -> np.ndarray:
    """Compute each set's inertia with each of its candidates added in turn as an extra centre."""

    def compute_inertias(block: np.ndarray) -> np.ndarray:
        vectors = np.asfortranarray(block[:, :_NUM_FEATURES])
        return np.array(
            [
                np.minimum(
                    squared_distances(vectors, candidate_set),
                    _min_squared_distances(vectors, centres),
                ).sum(axis=1)
                for centres, candidate_set in zip(centre_sets, candidates, strict=True)
            ]
        )

    return sum_over_blocks(points, compute_inertias, candidates.shape[:2])


def _update_centres(
    points: DataFrame, clusterings: Sequence[Clustering], rng: np.random.Generator
) -> list[np.ndarray]:
    """Return each clustering's means, reseeding its first empty cluster with a sampled point."""
    centre_sets = [clustering.means for clustering in clusterings]
    to_reseed = [
        i for i, clustering in enumerate(clusterings) if not clustering.sizes.all()
    ]
    if to_reseed:
        sampled = _sample_candidates(
            points, [centre_sets[i] for i in to_reseed], 1, rng
        )
        for i, (vector,) in zip(to_reseed, sampled, strict=True):
            centre_sets[i][clusterings[i].sizes.argmin()] = vector
    return centre_sets
