"""Datasets derived from the input tables and shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.models.segments import SegmentModel
from tillsight.operators import cleaning, customers, purchases, rfm
from tillsight.operators.inspection import count_rows_in_files
from tillsight.session import run_concurrently
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import read_input


class Inputs:
    """Accessors for the input and derived tables of a data directory. Results are not cached."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self.spark, self.data_dir, name)

    def sales(self) -> DataFrame:
        """Return the clean sale lines."""
        return cleaning.sales(self.table("invoice_lines"))

    def written_sales(self, *columns: str) -> DataFrame:
        """Materialize the given columns of the clean sales, for jobs that read them repeatedly.

        Cleaning reads every raw column, so materializing limits a job to one scan of the raw lines.
        """
        return materialize(self.sales().select(*columns))

    def features(self) -> DataFrame:
        """Compute the seven features of each customer."""
        return customers.customer_features(self.sales())

    def rfm_results(self) -> DataFrame:
        """Compute each customer's RFM metrics, scores and segment."""
        return rfm.rfm_results(customers.rfm_features(self.sales()))

    def segment_model(self) -> SegmentModel:
        """Load the current segmentation model."""
        return SegmentModel.read(self.spark, self.data_dir)

    def clustered(self) -> DataFrame:
        """Return each customer's features and cluster assignment from the current model."""
        model, features = run_concurrently(
            self.spark, self.segment_model, self.features
        )
        return model.assign(features)

    def purchases(self) -> DataFrame:
        """Materialize the purchase events, one row per customer and purchase timestamp."""
        return materialize(purchases.purchase_events(self.sales()))

    def model_purchases(self) -> DataFrame:
        """Return ``purchases`` without invoice numbers, which need a sort and no model uses."""
        sales = self.sales()
        return materialize(
            purchases.purchase_baskets(sales, count_rows_in_files(sales))
        )

    def prediction_data(self) -> DataFrame:
        """Return each repeat purchase with its predictors and label."""
        return purchases.prediction_data(self.purchases())

    def training_rows(self) -> DataFrame:
        """Build the prediction data from ``model_purchases``."""
        return purchases.prediction_data(self.model_purchases())
