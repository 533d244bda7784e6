"""Streaming jobs that update customer cluster assignments and cluster centres from sales."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.incremental.features import CustomerFeatureState
from tillsight.models import kmeans
from tillsight.models.segments import SegmentModel
from tillsight.operators import cleaning
from tillsight.operators.customers import SALE_COLUMNS
from tillsight.sources.batches import AppendTable
from tillsight.sources.schemas import INPUT_SCHEMAS, SCALED_FEATURES
from tillsight.sources.store import Store
from tillsight.sources.tables import create_small_table
from tillsight.streaming.job import Flow, StreamJob

_CENTRE_VERSION_SCHEMA = {
    "version": "bigint",
    **INPUT_SCHEMAS["segment_centres"],
    "customers": "bigint",
    "inertia": "double",
    "moved": "double",
}


class CustomerClusters(StreamJob):
    """Upserts customer totals from each micro-batch and assigns all customers to existing clusters.

    A new sale also changes every other customer's recency, so recency and cluster are computed on read.
    """

    inputs = ("invoice_lines",)

    def __init__(self, store: Store, model: SegmentModel) -> None:
        super().__init__(store)
        self.model = model
        self.ledger = CustomerFeatureState(store)

    def flows(self, invoice_lines: DataFrame) -> list[Flow]:
        sales = cleaning.sales(invoice_lines).select(*SALE_COLUMNS)
        return [Flow("customer_clusters", sales, self.ledger.merge)]

    def result(self) -> DataFrame:
        return self.model.assign(self.ledger.features()).drop("distance")


class CentreUpdates(StreamJob):
    """Updates the cluster centres after every micro-batch and saves each version.

    Each centre moves a ``learning_rate`` fraction of the way to its cluster mean, so segments change
    gradually and keep the IDs that campaigns refer to. The update uses all customers: those in the
    batch have just purchased, so using only them would bias every centre towards zero recency.
    """

    inputs = ("invoice_lines",)

    def __init__(
        self, store: Store, model: SegmentModel, learning_rate: float = 0.5
    ) -> None:
        super().__init__(store)
        self.initial = model
        self.pace = learning_rate
        self.ledger = CustomerFeatureState(
            Store(self.spark, store.path("centre_inputs"))
        )
        self.versions = AppendTable(store, "centre_versions", _CENTRE_VERSION_SCHEMA)

    def flows(self, invoice_lines: DataFrame) -> list[Flow]:
        sales = cleaning.sales(invoice_lines).select(*SALE_COLUMNS)
        return [Flow("centre_updates", sales, self.store_batch)]

    def model(self, version: float = math.inf) -> SegmentModel:
        """Return the model as of ``version`` (default: latest). Version 0 is the initial model."""
        batch_id = self.versions.last_before(version)
        if batch_id is None:
            return self.initial
        stored_centres = self.versions.read_batch(batch_id).select(
            "cluster_id", *SCALED_FEATURES
        )
        rows = sorted(stored_centres.take(len(self.initial.cluster_ids)))
        return replace(self.initial, centres=np.array([row[1:] for row in rows]))

    def store_batch(self, sales: DataFrame, batch_id: int) -> None:
        """Merge sales into the feature state and save the updated centres as the next version."""
        self.ledger.merge(sales, batch_id)
        model = self.model(version=batch_id)
        points = kmeans.as_points(
            model.vectors(self.ledger.features(before=batch_id + 1))
        )
        (current_fit,) = kmeans.evaluate_centres(points, [model.centres])
        updated_fit = current_fit.moved_by(self.pace)
        rows = zip(
            model.cluster_ids,
            *updated_fit.centres.T.tolist(),
            updated_fit.sizes.astype(int).tolist(),
            updated_fit.inertias.tolist(),
            np.linalg.norm(updated_fit.centres - current_fit.centres, axis=1).tolist(),
            strict=True,
        )
        centres = create_small_table(
            self.spark, ((batch_id + 1, *row) for row in rows), _CENTRE_VERSION_SCHEMA
        )
        self.versions.add(centres, batch_id)

    def result(self) -> DataFrame:
        """Return all saved versions of each centre, with cluster size and distance moved."""
        latest_version = max(self.versions.batches(), default=0) + 1
        return self.versions.read().withColumn(
            "is_latest", col("version") == latest_version
        )
