"""Fit, refit and evaluate segment models on customer features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from tillsight.functions.draws import SEED
from tillsight.models import kmeans
from tillsight.models.blocks import repartition_and_cache
from tillsight.models.kmeans import Clustering
from tillsight.models.scaler import Scaler
from tillsight.models.segments import SegmentModel
from tillsight.models.silhouette import silhouettes
from tillsight.sources.schemas import INPUT_SCHEMAS, SCALED_FEATURES
from tillsight.sources.tables import create_small_table

CLUSTER_COUNTS = range(2, 11)
OUTLIER_DEVIATIONS = 3.0

# A sweep reports only the overall mean silhouette, where per-cluster errors partly cancel out.
SWEEP_ANCHORS = 400

_CENTRE_REPORT_SCHEMA = {
    **INPUT_SCHEMAS["segment_centres"],
    "customers": "bigint",
    "inertia": "double",
}


def _cache_scaled_points(customers: DataFrame, scaler: Scaler, seed: int = SEED):
    return repartition_and_cache(kmeans.as_points(scaler.transform(customers), seed))


def _build_centre_rows(cluster_ids: Sequence[int], clustering: Clustering):
    sizes = clustering.sizes.astype(int).tolist()
    inertias = clustering.inertias.tolist()
    return zip(
        cluster_ids, *clustering.centres.T.tolist(), sizes, inertias, strict=True
    )


@dataclass(frozen=True, eq=False)
class SweepResult:
    """The best clustering and its mean silhouette score for each evaluated cluster count."""

    scaler: Scaler
    clusterings: dict[int, Clustering]
    silhouettes: dict[int, float]

    @property
    def best_k(self) -> int:
        """The ``k`` with the highest silhouette (smallest on ties), or 1 if none was feasible."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=1)

    def best_model(self) -> SegmentModel:
        """Return the model for ``best_k``, falling back to a single cluster at the mean."""
        if not self.clusterings:
            return SegmentModel.numbered(
                self.scaler, np.zeros((1, len(SCALED_FEATURES)))
            )
        return SegmentModel.numbered(self.scaler, self.clusterings[self.best_k].centres)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``k`` and cluster: centre, size, inertia and overall silhouette."""
        rows = (
            (k, *row, self.silhouettes[k], k == self.best_k)
            for k, clustering in self.clusterings.items()
            for row in _build_centre_rows(range(k), clustering)
        )
        schema = {
            "k": "int",
            **_CENTRE_REPORT_SCHEMA,
            "silhouette": "double",
            "is_best": "boolean",
        }
        return create_small_table(spark, rows, schema)


def sweep_cluster_counts(
    customers: DataFrame,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    num_starts: int = kmeans.NUM_STARTS,
    seed: int = SEED,
) -> SweepResult:
    """Standardise the features and fit each cluster count below the number of distinct vectors."""
    scaler = Scaler.fit(customers)
    with _cache_scaled_points(customers, scaler, seed) as points:
        num_distinct = len(kmeans.distinct_vectors(points, max(cluster_counts) + 1))
        feasible_counts = [k for k in cluster_counts if k < num_distinct]
        if not feasible_counts:
            return SweepResult(scaler, {}, {})
        fitted = kmeans.fit(points, feasible_counts, num_starts, seed)
        scores = silhouettes(points, list(fitted.values()), SWEEP_ANCHORS)
    return SweepResult(
        scaler, fitted, {k: s.overall for k, s in zip(fitted, scores, strict=True)}
    )


def fit_model(
    customers: DataFrame, k: int, num_starts: int = kmeans.NUM_STARTS, seed: int = SEED
) -> SegmentModel:
    """Standardise the features and fit ``k`` clusters, capped at the number of distinct vectors."""
    scaler = Scaler.fit(customers)
    with _cache_scaled_points(customers, scaler, seed) as points:
        centres = kmeans.distinct_vectors(points, k + 1)
        if len(centres) > k:
            centres = kmeans.fit(points, [k], num_starts, seed)[k].centres
    return SegmentModel.numbered(scaler, centres)


def flag_outliers(
    customers: DataFrame, scaler: Scaler, threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Add ``is_outlier``: whether any scaled feature exceeds ``threshold`` in absolute value."""
    max_deviation = greatest(*map(F.abs, SCALED_FEATURES))
    is_outlier = (max_deviation > threshold).alias("is_outlier")
    return scaler.transform(customers).select(*customers.columns, is_outlier)


def refined(model: SegmentModel, customers: DataFrame) -> DataFrame:
    """Return refitted centres with their original ids, sizes, inertia and the iteration count."""
    with _cache_scaled_points(customers, model.scaler) as points:
        clustering, iterations = kmeans.refine(points, model.centres)
    rows = (
        (*row, iterations) for row in _build_centre_rows(model.cluster_ids, clustering)
    )
    return create_small_table(
        customers.sparkSession, rows, {**_CENTRE_REPORT_SCHEMA, "rounds": "int"}
    )


def compute_silhouette_scores(model: SegmentModel, customers: DataFrame) -> DataFrame:
    """Compute the mean silhouette score per non-empty cluster and overall.

    Scores are null if fewer than two clusters have customers.
    """
    with _cache_scaled_points(customers, model.scaler) as points:
        (clustering,) = kmeans.evaluate_centres(points, [model.centres])
        non_empty = np.flatnonzero(clustering.sizes)
        means, overall = [None] * len(non_empty), None
        if len(non_empty) > 1:
            (scores,) = silhouettes(points, [clustering.take(non_empty)])
            means, overall = scores.per_cluster.tolist(), scores.overall
    rows = (
        (model.cluster_ids[index], int(clustering.sizes[index]), mean, overall)
        for index, mean in zip(non_empty, means, strict=True)
    )
    schema = {
        "cluster_id": "bigint",
        "customers": "bigint",
        "silhouette": "double",
        "overall_silhouette": "double",
    }
    return create_small_table(customers.sparkSession, rows, schema)
