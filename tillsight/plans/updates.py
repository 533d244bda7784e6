"""Jobs that incrementally update stored tables from new uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, year

from tillsight.errors import TillsightError
from tillsight.functions.dates import days
from tillsight.incremental.features import CustomerFeatureState
from tillsight.incremental.sales import SalesTable
from tillsight.incremental.segment_history import SegmentHistory
from tillsight.operators import cleaning, customers, rfm_history
from tillsight.operators.inspection import signature
from tillsight.plans.inputs import Inputs
from tillsight.sources import scratch
from tillsight.sources.store import Store

INCREMENT_DAYS = 30

_FULL_REBUILD_NOTE = "part of a whole input"


def apply_upload(store: Store, lines: DataFrame, number: int) -> DataFrame:
    """Load one upload of raw lines into the ``sales`` table and update ``customer_features``.

    Upload numbers must increase. Retries are idempotent, and later uploads are rejected until a
    partially applied one has been retried. Reusing a number for different sales raises an error.
    """
    sales = SalesTable(store)
    feature_state = CustomerFeatureState(store)
    merged_batches = set(feature_state.totals.batches())
    sales_signature = signature(cleaning.sales(lines, "received_at"))
    if (
        number in merged_batches
        and feature_state.totals.changes.note(number) != sales_signature
    ):
        raise TillsightError(
            f"Number {number} was used for other sales; give a higher one."
        )
    incomplete_batches = (
        {int(name) for name in sales.loaded() if name.isdigit()}
        - merged_batches
        - {number}
    )
    if incomplete_batches:
        raise TillsightError(
            f"Upload {min(incomplete_batches)} is unfinished; offer it again first."
        )
    if number not in merged_batches and number < max(merged_batches, default=0):
        raise TillsightError(
            f"Upload {number} is out of order; give it a higher number."
        )
    sales.load(lines, str(number))
    with scratch.step(store.spark):
        if number not in merged_batches:
            feature_state.merge(cleaning.sales(lines), number, sales_signature)
        return store.write("customer_features", feature_state.features())


def load_sales_increments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploads into the sales table in quarterly batches and return a monthly summary.

    The latest quarter is replayed to simulate a lost acknowledgement and detected as a duplicate.
    On a rerun, a quarter with new lines is reloaded, and one with missing lines raises an error.
    """
    lines = Inputs(spark, data_dir).table("invoice_lines")
    quarter = concat_ws("-Q", year("received_at"), F.quarter("received_at"))
    partition_paths = scratch.write_partitioned(
        lines, quarter, scratch.new_temp_path(spark, "uploads")
    )
    sorted_quarters = sorted(partition_paths)
    sales_table = SalesTable(Store(spark, out_dir))
    for batch_id in sorted_quarters + sorted_quarters[-1:]:
        sales_table.load(
            spark.read.schema(lines.schema).parquet(partition_paths[batch_id]), batch_id
        )
    return sales_table.monthly_summary()


def upsert_customer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write customer features excluding the last 30 days of uploads, then upsert that increment.

    The result matches a full rebuild, and ``change`` shows whether each customer was inserted,
    updated or carried forward. Raises if the store contains batches from uploads or a stream.
    """
    lines = Inputs(spark, data_dir).table("invoice_lines")
    store = Store(spark, out_dir)
    cutoff = customers.get_snapshot_time(lines, "received_at") - days(INCREMENT_DAYS)
    state = CustomerFeatureState(store)
    if any(
        state.totals.changes.note(batch_id) != _FULL_REBUILD_NOTE
        for batch_id in state.totals.batches()
    ):
        raise TillsightError(
            f"{store.root} holds other batches, which this job would overwrite."
        )
    state.merge(
        cleaning.sales(lines.where(col("received_at") <= cutoff)), 0, _FULL_REBUILD_NOTE
    )
    store.write("customer_features", state.features(before=1))
    state.merge(
        cleaning.sales(lines.where(col("received_at") > cutoff)), 1, _FULL_REBUILD_NOTE
    )
    return state.with_changes(
        store.write("customer_features", state.features()), batch=1
    )


def merge_segment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge any missing quarterly RFM segments into the effective-dated segment history.

    Older quarters are backfilled in one merge; the latest quarter follows as the regular update.
    """
    history = SegmentHistory(Store(spark, out_dir))
    sales = Inputs(spark, data_dir).sales()
    segments = scratch.materialize(
        rfm_history.segments_at_cutoffs(
            sales, "quarter", after=history.merged_through()
        )
    )
    is_latest = col("cutoff") == lit(segments.agg(F.max("cutoff")).first()[0])
    history.merge(segments.where(~is_latest))
    history.merge(segments.where(is_latest))
    return history.read()
