"""Multi-stage batch jobs that run from scratch or resume after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tillsight.functions.columns import union_by_name
from tillsight.operators import cleaning, customers, purchases, rfm
from tillsight.operators.inspection import files_signature
from tillsight.plans import stages
from tillsight.plans.inputs import Inputs
from tillsight.session import run_concurrently
from tillsight.sources import csv_files, scratch
from tillsight.sources.schemas import INVOICE_LINE_SCHEMA
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store
from tillsight.sources.tables import read_input

# Table builders for the resumable run. Each reads the raw lines or the tables listed before it.
RESUMABLE_TABLES: dict[str, Callable[[DataFrame, Store], DataFrame]] = {
    "clean_sales": lambda lines, _: cleaning.sales(lines),
    "return_lines": lambda lines, _: cleaning.returns(lines),
    "build_customer_features": lambda _, store: customers.customer_features(
        store.read("clean_sales")
    ),
    "rfm_scores": lambda _, store: rfm.rfm_results(
        store.read("build_customer_features")
    ),
    "repurchase_training_set": lambda _, store: purchases.prediction_data(
        materialize(
            purchases.purchase_events_from_materialized(store.read("clean_sales"))
        )
    ),
}


def build_missing_tables(
    store: Store, lines: DataFrame, names: Sequence[str] = tuple(RESUMABLE_TABLES)
) -> dict[str, bool]:
    """Build missing or stale tables in order and return whether each table was reused.

    Each table records a signature of its input files and is reused only if that still matches.
    """
    input_signature = files_signature(lines)
    reused = {name: store.note(name) == input_signature for name in names}
    for name in names:
        if not reused[name]:
            with scratch.step(store.spark):
                store.write(name, RESUMABLE_TABLES[name](lines, store), input_signature)
    return reused


def _control_totals(store: Store, name: str, reused: bool) -> DataFrame:
    table = store.read(name)
    amount_col = "total_price" if "total_price" in table.columns else "monetary"
    return table.agg(
        lit(name).alias("stage"),
        lit(reused).alias("reused"),
        count("*").alias("n_rows"),
        zeroifnull(F.sum(amount_col).cast("double")).alias("amount"),
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted run, reusing committed tables, and report control totals per table.

    If the store is empty, an interruption is simulated first: the RFM scores are written but not
    committed, and the run resumes from there. Tables built from different input files are
    rebuilt.
    """
    lines = read_input(spark, data_dir, "invoice_lines")
    store = Store(spark, out_dir)
    if store.is_empty():
        *committed, uncommitted, _ = RESUMABLE_TABLES
        build_missing_tables(store, lines, committed)
        RESUMABLE_TABLES[uncommitted](lines, store).write.parquet(
            store.next_folder(uncommitted)
        )
    reused = build_missing_tables(store, lines)
    return union_by_name(_control_totals(store, name, reused[name]) for name in reused)


def _count_rows_per_customer(store: Store, name: str, count_col: str) -> DataFrame:
    return store.read(name).groupBy("customer_id").agg(count("*").alias(count_col))


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ingestion, cleaning, segmentation and training on the CSV invoice files.

    Runs the full batch pipeline and writes the output of every stage. Returns one row per customer,
    joined from the stored tables, as a consistency check across stages.
    """
    store = Store(spark, out_dir)
    stages.import_lines(store, csv_files.read_source_lines(spark, data_dir))
    stages.preprocess(store)
    run_concurrently(spark, lambda: stages.segment(store), lambda: stages.train(store))
    customer_tables = (
        _count_rows_per_customer(store, "clean_sales", "n_sales"),
        _count_rows_per_customer(store, "return_lines", "n_returns"),
        store.read("customer_features").select("customer_id", *rfm.METRICS),
        store.read("rfm_results").select("customer_id", "rfm_segment"),
        _count_rows_per_customer(store, "prediction_data", "prediction_rows"),
        store.read("clustered_customers").select("customer_id", "cluster_id"),
    )
    joined = reduce(
        lambda left, right: left.join(right, "customer_id", "left"), customer_tables
    )
    return joined.fillna(0, ["n_returns", "prediction_rows"])


def export_stage_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    plain_rows: int = stages.PLAIN_EXPORT_ROWS,
) -> DataFrame:
    """Export all ten stage tables, from raw lines to feature importances, as validated CSV.

    Returns the manifest with each table's shape. If a file fails round-trip validation, the job
    fails and the previous exports remain current. Tables with more than ``plain_rows`` rows are
    written as ``.csv.gz``.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, out_dir)
    store.write("raw_lines", inputs.table("invoice_lines").select(*INVOICE_LINE_SCHEMA))
    features = stages.preprocess(store)

    def rank_features() -> None:
        events = materialize(
            purchases.purchase_events_from_materialized(store.read("clean_sales"))
        )
        prediction_data = store.write(
            "prediction_data", purchases.prediction_data(events)
        )
        stages.rank_factors(store, lambda: prediction_data)

    run_concurrently(
        spark,
        rank_features,
        lambda: stages.segment_with(store, inputs.segment_model(), features),
    )
    return stages.export(store, plain_rows)
