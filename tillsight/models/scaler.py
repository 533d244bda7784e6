"""Z-score standardisation of customer features."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct, when

from tillsight.errors import InvalidModelError
from tillsight.sources.schemas import FEATURES, INPUT_SCHEMAS, SCALED_FEATURES
from tillsight.sources.tables import create_small_table


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale. Features with no settings or a zero scale are mapped to 0."""

    settings: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, customers: DataFrame) -> Scaler:
        """Compute each feature's mean and population standard deviation in one pass."""

        def compute_stats(feature: str) -> Column:
            has_variance = F.min(feature) < F.max(feature)
            return struct(
                avg(feature), when(has_variance, stddev_pop(feature)).otherwise(0.0)
            )

        feature_stats = zip(
            FEATURES, customers.agg(*map(compute_stats, FEATURES)).first(), strict=True
        )
        return cls(
            {feature: (mean or 0.0, scale) for feature, (mean, scale) in feature_stats}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Load a scaler from a table with one row per feature."""
        rows = table.where(col("feature").isin(*FEATURES)).take(len(FEATURES))
        settings = {row.feature: (row.mean_value, row.scale_value) for row in rows}
        for feature, stats in settings.items():
            if not all(value is not None and math.isfinite(value) for value in stats):
                raise InvalidModelError(
                    f"The scaler holds a non-finite value for '{feature}'."
                )
        return cls(settings)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler to a table with the schema that ``from_table`` expects."""
        rows = ((feature, *stats) for feature, stats in self.settings.items())
        return create_small_table(spark, rows, INPUT_SCHEMAS["feature_scaler"])

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add the seven standardised ``z_`` columns."""
        scaled_cols = map(self._scaled, FEATURES)
        return customers.withColumns(
            dict(zip(SCALED_FEATURES, scaled_cols, strict=True))
        )

    def _scaled(self, feature: str) -> Column:
        mean, scale = self.settings.get(feature, (0.0, 0.0))
        return (col(feature) - mean) / scale if scale else lit(0.0)
