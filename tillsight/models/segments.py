"""Customer segmentation model: a feature scaler and the cluster centres used for assignment."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, lit, sqrt, struct, zip_with

from tillsight.errors import InvalidModelError
from tillsight.models.scaler import Scaler
from tillsight.session import run_concurrently
from tillsight.sources.schemas import INPUT_SCHEMAS, SCALED_FEATURES
from tillsight.sources.store import Store
from tillsight.sources.tables import input_path, read_input, create_small_table

SEGMENT_MODEL = "segment_model"

# Centres are embedded in the query plan as literals, so the model size must be bounded.
MAX_CENTRES = 1000


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """Cluster centres in scaled feature space, one row per id in ``cluster_ids`` (ascending)."""

    scaler: Scaler
    cluster_ids: tuple[int, ...]
    centres: np.ndarray

    @classmethod
    def numbered(cls, scaler: Scaler, centres: np.ndarray) -> SegmentModel:
        """Create a model with sequential cluster ids starting at 0."""
        return cls(scaler, tuple(range(len(centres))), centres)

    @classmethod
    def from_tables(cls, scaler_df: DataFrame, centres_df: DataFrame) -> SegmentModel:
        """Load and validate a model from its scaler and centres tables."""
        rows = sorted(
            centres_df.select("cluster_id", *SCALED_FEATURES).take(MAX_CENTRES + 1)
        )
        if not rows:
            raise InvalidModelError("The segment model has no centres.")
        if len(rows) > MAX_CENTRES:
            raise InvalidModelError(
                f"The segment model has more than {MAX_CENTRES} centres."
            )
        centres = np.array([row[1:] for row in rows], dtype=float)
        if not np.isfinite(centres).all():
            raise InvalidModelError(
                "A centre of the segment model holds a non-finite value."
            )
        return cls(Scaler.from_table(scaler_df), tuple(row[0] for row in rows), centres)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SegmentModel:
        """Load a model from the tables ``feature_scaler`` and ``segment_centres`` in a folder."""
        scaler_df = read_input(spark, folder, "feature_scaler")
        return cls.from_tables(scaler_df, read_input(spark, folder, "segment_centres"))

    @classmethod
    def load(cls, store: Store) -> SegmentModel:
        """Load the model written to the store by ``save``."""
        store.require(SEGMENT_MODEL, stage="segment")
        return cls.read(store.spark, store.location(SEGMENT_MODEL))

    def save(self, store: Store) -> None:
        """Write both tables as one version, so readers always get matching centres and scaler."""
        spark = store.spark
        scaler_df = self.scaler.to_table(spark)
        centres_df = self.centres_table(spark)
        with store.replacing(SEGMENT_MODEL) as folder:
            run_concurrently(
                spark,
                lambda: scaler_df.write.parquet(input_path(folder, "feature_scaler")),
                lambda: centres_df.write.parquet(input_path(folder, "segment_centres")),
            )

    def centres_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame with one row per cluster."""
        rows = zip(self.cluster_ids, *self.centres.T.tolist(), strict=True)
        return create_small_table(spark, rows, INPUT_SCHEMAS["segment_centres"])

    def vectors(self, customers: DataFrame) -> DataFrame:
        """Return each customer's id and scaled features."""
        return self.scaler.transform(customers).select("customer_id", *SCALED_FEATURES)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest centre's ``cluster_id`` and ``distance``, breaking ties by lowest id.

        The centres are iterated as an array. With a separate expression per centre, as few as ten
        make the generated code too long for the JVM to compile.
        """
        centres = lit(self.centres.tolist()).cast("array<array<double>>")
        ids = lit(list(self.cluster_ids)).cast("array<bigint>")
        return (
            self.scaler.transform(customers)
            .withColumn("nearest", array_min(zip_with(centres, ids, _distance_struct)))
            .select(
                *customers.columns,
                col("nearest.id").alias("cluster_id"),
                sqrt("nearest.squared").alias("distance"),
            )
        )


def _distance_struct(centre: Column, cluster_id: Column) -> Column:
    """Return a struct of the squared distance to a centre and its cluster id."""
    squared = sum(
        (col(name) - centre[axis]) ** 2 for axis, name in enumerate(SCALED_FEATURES)
    )
    return struct(squared.alias("squared"), cluster_id.alias("id"))
