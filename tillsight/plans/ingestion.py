"""Jobs that ingest, profile, clean and export invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, inspection, typos
from tillsight.plans import stages
from tillsight.plans.inputs import Inputs
from tillsight.sources import csv_files
from tillsight.sources.schemas import INVOICE_LINE_SCHEMA, SALE_SCHEMA
from tillsight.sources.store import Store
from tillsight.sources.tables import read_input


def ingest_invoice_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the source CSV files into the typed raw table and quarantine malformed lines.

    Lines are validated individually so that one bad line cannot fail the load. Headers and empty
    lines are skipped and resent lines are deduplicated. Returns the accepted lines.
    """
    lines = csv_files.read_source_lines(spark, data_dir)
    return stages.import_lines(Store(spark, out_dir), lines)


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each malformed line with its position and rejection reason, for the sender to fix.

    The ``reason`` is ``structure`` for invalid quoting or a wrong field count, and otherwise the
    name of the first field that is not a valid number or timestamp.
    """
    lines = csv_files.read_source_lines(spark, data_dir, keep_resent=True)
    rejected = csv_files.select_rejected_lines(csv_files.parse_lines(lines))
    return Store(spark, out_dir).write("quarantine", rejected.distinct())


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, column types and missing values of the raw invoice lines.

    Cleaning drops lines with a null in any column, so this shows which columns will cause drops.
    """
    return inspection.profile(read_input(spark, data_dir, "invoice_lines"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw invoice lines by upload time.

    The other columns break ties, so the preview is independent of the file layout.
    """
    return inspection.preview(
        read_input(spark, data_dir, "invoice_lines"), "received_at"
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, positive sale lines, with calendar columns and line totals.

    Every analysis starts from these lines. Duplicate lines are genuine sales and are kept;
    cancellation (``C``) invoices are excluded.
    """
    return cleaning.sales(read_input(spark, data_dir, "invoice_lines"))


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the return lines that pass cleaning, with the same schema as clean sales.

    Most cancellations have a negative quantity and are filtered out, so the result can be empty.
    """
    return cleaning.returns(read_input(spark, data_dir, "invoice_lines"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that cleaning kept or dropped, by upload month and reason.

    Each line is counted once, under the first matching reason, so a spike in one reason's share
    indicates a data quality issue in the uploads.
    """
    return cleaning.audit(read_input(spark, data_dir, "invoice_lines"))


def unusual_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sale lines that are outliers for their product and could distort segmentation.

    A line is flagged when its quantity is over 100 times the product's median, or its price differs
    from the median by more than a factor of ten. No values are corrected.
    """
    return typos.find_outlier_lines(
        Inputs(spark, data_dir).written_sales(*typos.LINE_COLUMNS)
    )


def build_customer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clean sales, returns and the seven behavioural features of each customer.

    The features are the input to segmentation. Recency is measured in days from the latest sale in
    the dataset rather than from today, so reruns on the same data are reproducible.
    """
    return stages.preprocess(
        Store(spark, out_dir), read_input(spark, data_dir, "invoice_lines")
    )


def export_sales_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export clean sales as CSV for downstream tools and return the rows read back from the files.

    Quotes, line breaks and leading or trailing spaces are preserved. Only strings that match a
    null marker, such as ``NA``, are read back as null.
    """
    store = Store(spark, out_dir)
    stages.export_table(store, "sales_csv", clean_sales(spark, data_dir))
    return csv_files.read_table(spark, store.location("sales_csv"), SALE_SCHEMA)


def reimport_raw_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw invoice lines as validated CSV files and reimport them as the raw table.

    This connects data collection to preprocessing. The round trip is lossless, except that strings
    matching a null marker, such as ``NA``, are read back as null. The import validates the files
    on read; the previous files and table remain current until validation succeeds.
    """
    store = Store(spark, out_dir)
    lines = read_input(spark, data_dir, "invoice_lines")
    stages.export_table(
        store,
        "csv/raw_lines",
        lines.select(*INVOICE_LINE_SCHEMA),
        checked_by=stages.import_export,
    )
    return store.read_as("raw_lines", INVOICE_LINE_SCHEMA)
