"""Batch pipeline stages. Each reads upstream outputs from the store and writes its own.

    import -> preprocess -+-> segment -> publish, publish_charts
                          +-> train   -> score, score_customers

``export`` can run after any stage and exports the tables written so far.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnotnull, lit, when

from tillsight.errors import MissingInputError, TillsightError
from tillsight.models import clustering, purchase
from tillsight.models.purchase import CLASSIFIER, REGRESSOR, PurchaseModels
from tillsight.models.segments import SegmentModel
from tillsight.models.trees import FOREST_DEPTH, Classifier
from tillsight.operators import (
    charts,
    cleaning,
    clusters,
    customers,
    inspection,
    marketing,
    purchases,
    requests,
    rfm,
)
from tillsight.session import run_concurrently
from tillsight.sources import csv_files, scratch
from tillsight.sources.schemas import FEATURES, INVOICE_LINE_SCHEMA, PREDICTORS
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store
from tillsight.sources.tables import require_columns, create_small_table

log = logging.getLogger(__name__)

EXPORTED_TABLES = (
    "raw_lines",
    "clean_sales",
    "return_lines",
    "customer_features",
    "rfm_results",
    "clustered_customers",
    "cluster_statistics",
    "cluster_profiles",
    "prediction_data",
    "feature_importances",
)

# Uncompressed CSV is about ten times a table's stored size, so larger tables are exported gzipped.
PLAIN_EXPORT_ROWS = csv_files.ROWS_PER_FILE

_MANIFEST_SCHEMA = {"table_name": "string", "n_columns": "int", "n_rows": "bigint"}


def stage(run: Callable[..., Any]) -> Callable[..., Any]:
    """Wrap a stage to commit its writes atomically and clean up its scratch space afterwards."""

    @wraps(run)
    def wrapper(store: Store, *args: Any, **kwargs: Any) -> Any:
        with scratch.step(store.spark), store.replacing_together() as transaction:
            return run(transaction, *args, **kwargs)

    return wrapper


@stage
def import_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Parse incoming CSV lines and write ``raw_lines``, ``quarantine`` and ``raw_profile``."""
    text_if_rejected = when(isnotnull("reason"), col("line_text"))
    parsed = materialize(
        csv_files.parse_lines(lines).withColumn("line_text", text_if_rejected)
    )
    valid_lines = csv_files.select_valid_lines(parsed)
    outputs = store.write_all(
        {
            "raw_lines": valid_lines,
            "quarantine": csv_files.select_rejected_lines(parsed),
            "raw_profile": inspection.profile(valid_lines),
        }
    )
    log.info(
        "Imported %d lines as %s",
        outputs["raw_profile"].first().n_rows,
        valid_lines.dtypes,
    )
    return outputs["raw_lines"]


def _validate_export(folder: str, actual: Row, exported: Row) -> None:
    if actual != exported:
        raise TillsightError(f"The files in {folder} do not hold what was exported.")


@stage
def import_export(store: Store, exported: Row | None = None) -> DataFrame:
    """Store the exported ``csv/raw_lines`` as ``raw_lines`` again.

    Given the fingerprint of what was ``exported``, it fails unless the imported lines match it.
    """
    store.require("csv/raw_lines", stage="export")
    folder = store.location("csv/raw_lines")
    lines = csv_files.read_exported_lines(store.spark, folder)
    write = partial(store.write, "raw_lines")
    if exported is None:
        return write(lines)
    _validate_export(folder, inspection.fingerprint(lines, write), exported)
    return store.read_as("raw_lines", INVOICE_LINE_SCHEMA)


@stage
def preprocess(store: Store, lines: DataFrame | None = None) -> DataFrame:
    """Write ``clean_sales``, ``return_lines`` and ``customer_features``; return the features.

    Uses the imported ``raw_lines`` unless ``lines`` is given. The input is scanned only once.
    """
    if lines is None:
        store.require("raw_lines", stage="import")
        lines = store.read("raw_lines")
    require_columns(lines, INVOICE_LINE_SCHEMA, "raw_lines")
    target_table = when(col("is_return") == 0, "clean_sales").otherwise("return_lines")
    sales, _ = store.write_split(
        cleaning.sales_and_returns(lines), target_table, "clean_sales", "return_lines"
    )
    return store.write(
        "customer_features", customers.customer_features(sales, is_written=True)
    )


@stage
def describe_clusters(store: Store, clustered: DataFrame) -> None:
    """Write ``clustered_customers``, ``cluster_statistics`` and ``cluster_profiles``."""
    clustered = store.write("clustered_customers", clustered)
    statistics = store.write(
        "cluster_statistics", clusters.compute_statistics(clustered)
    )
    store.write("cluster_profiles", clusters.build_profiles(statistics))


@stage
def segment(store: Store) -> None:
    """Write ``rfm_results``, the silhouette score per k, the best model and its cluster tables."""
    store.require("customer_features", stage="preprocess")
    features = store.read("customer_features")
    sweep, _ = run_concurrently(
        store.spark,
        lambda: clustering.sweep_cluster_counts(features),
        lambda: store.write("rfm_results", rfm.rfm_results(features)),
    )
    log.info(
        "Chose %d clusters from the silhouettes %s", sweep.best_k, sweep.silhouettes
    )
    model = sweep.best_model()
    run_concurrently(
        store.spark,
        lambda: store.write("kmeans_sweep", sweep.to_table(store.spark)),
        lambda: model.save(store),
        lambda: describe_clusters(store, model.assign(features)),
    )


@stage
def segment_with(store: Store, model: SegmentModel, features: DataFrame) -> None:
    """Write ``rfm_results`` and the cluster tables using an already fitted model."""
    run_concurrently(
        store.spark,
        lambda: describe_clusters(store, model.assign(features)),
        lambda: store.write("rfm_results", rfm.rfm_results(features)),
    )


@stage
def train_classifier(
    store: Store, rows: DataFrame, max_depth: int = FOREST_DEPTH
) -> Classifier:
    """Fit the repurchase model on train/test-split rows; save it and ``feature_importances``."""
    classifier = purchase.fit_classifier(rows, max_depth)
    if purchase.save_model(store, CLASSIFIER, classifier):
        store.write(
            "feature_importances",
            purchase.get_feature_importances(store.spark, classifier),
        )
    return classifier


def _build_value_dataset(prediction_data: DataFrame) -> DataFrame:
    return materialize(
        purchases.with_train_test_split(purchases.next_value_data(prediction_data))
    )


@stage
def train(store: Store, max_depth: int = FOREST_DEPTH) -> DataFrame:
    """Train and save both purchase models, and return their holdout metrics.

    Also writes ``prediction_data``, and saves the metrics as ``model_measures``.
    """
    events = materialize(_read_purchases(store))
    prediction_data = store.write("prediction_data", purchases.prediction_data(events))

    def train_and_evaluate_classifier() -> dict:
        dataset = purchases.with_train_test_split(prediction_data)
        return purchase.evaluate_classifier(
            train_classifier(store, dataset, max_depth), dataset
        )

    def train_and_evaluate_regressor() -> dict:
        dataset = _build_value_dataset(prediction_data)
        regressor = purchase.fit_regressor(dataset)
        _, metrics = run_concurrently(
            store.spark,
            lambda: purchase.save_model(store, REGRESSOR, regressor),
            lambda: purchase.evaluate_regressor(regressor, dataset),
        )
        return metrics

    metrics = run_concurrently(
        store.spark, train_and_evaluate_classifier, train_and_evaluate_regressor
    )
    log.info("Held-out measures: %s", metrics)
    return store.write(
        "model_measures", purchase.build_metrics_table(store.spark, *metrics)
    )


@stage
def fit_missing_models(store: Store, prediction_data: Callable[[], DataFrame]) -> None:
    """Fit and save any purchase model missing from the store; no data is read if both exist."""
    trainers = {
        CLASSIFIER: lambda rows: purchase.fit_classifier(
            purchases.with_train_test_split(rows)
        ),
        REGRESSOR: lambda rows: purchase.fit_regressor(_build_value_dataset(rows)),
    }

    def fit_and_save(name: str, rows: DataFrame) -> None:
        purchase.save_model(store, name, trainers[name](rows))

    if missing := [name for name in trainers if not purchase.is_trained(store, name)]:
        rows = materialize(prediction_data())
        run_concurrently(
            store.spark, *(partial(fit_and_save, name, rows) for name in missing)
        )


@stage
def rank_factors(store: Store, prediction_data: Callable[[], DataFrame]) -> DataFrame:
    """Write ``feature_importances`` from the saved classifier, fitting one if none is saved."""
    if purchase.is_trained(store, CLASSIFIER):
        classifier = purchase.load_classifier(store)
    else:
        classifier = purchase.fit_classifier(
            materialize(purchases.with_train_test_split(prediction_data()))
        )
    return store.write(
        "feature_importances", purchase.get_feature_importances(store.spark, classifier)
    )


def _read_purchases(store: Store) -> DataFrame:
    store.require("clean_sales", stage="preprocess")
    return purchases.purchase_events_from_materialized(store.read("clean_sales"))


def _read_segmented_customers(store: Store) -> DataFrame:
    segments = store.read("rfm_results").select("customer_id", "rfm_segment")
    return store.read("clustered_customers").join(segments, "customer_id")


@stage
def publish(
    store: Store, playbook: DataFrame, metrics: Sequence[str] = FEATURES
) -> DataFrame:
    """Write the table for each dashboard page and return the overview.

    Clusters are compared on ``metrics``. ``top_factors`` is included only once a classifier has
    been trained.
    """
    source_tables = ("clustered_customers", "rfm_results", "cluster_profiles")
    store.require(*source_tables, stage="segment")
    clustered, rfm_results, profiles = map(store.read, source_tables)
    dashboard_tables = {
        "overview": clusters.overview(clustered),
        "segment_distribution": rfm.segment_distribution(rfm_results),
        "cluster_comparison": clusters.compare_clusters(clustered, metrics),
        "cluster_segment_mix": clusters.segment_mix(_read_segmented_customers(store)),
        "cluster_strategies": marketing.cluster_strategies(profiles, playbook),
    }
    if store.has("feature_importances"):
        dashboard_tables["top_factors"] = charts.top_factors(
            store.read("feature_importances")
        )
    return store.write_all(dashboard_tables)["overview"]


@stage
def publish_charts(store: Store, metrics: Sequence[str] = rfm.METRICS) -> DataFrame:
    """Write the data for all charts to ``dashboard_charts``, comparing clusters on ``metrics``."""
    store.require("clustered_customers", "rfm_results", stage="segment")
    store.require("csv/feature_importances", stage="export")
    folder = store.location("csv/feature_importances")
    importances = csv_files.read_table(store.spark, folder, purchase.IMPORTANCES_SCHEMA)
    chart_data = charts.build_chart_data(
        materialize(_read_segmented_customers(store)), importances, metrics
    )
    return store.write("dashboard_charts", chart_data)


@stage
def score(store: Store, scoring_requests: DataFrame, playbook: DataFrame) -> DataFrame:
    """Score requests with the saved models; write ``scored_requests`` and ``request_cards``."""
    scored = PurchaseModels.load(store).score(requests.encode(scoring_requests))
    responses = marketing.with_actions(scored.drop(*PREDICTORS), playbook)
    responses = store.write("scored_requests", responses)
    store.write("request_cards", marketing.score_cards(responses, "request_id"))
    return responses


@stage
def score_customers(
    store: Store, purchase_events: DataFrame | None = None
) -> DataFrame:
    """Score every customer with the saved models and write ``customer_scores``.

    Uses the stored ``clean_sales`` unless ``purchase_events`` is given.
    """
    models = PurchaseModels.load(store)
    if purchase_events is None:
        purchase_events = _read_purchases(store)
    scored = models.score(purchases.current_predictors(purchase_events))
    return store.write("customer_scores", scored.drop("band"))


def export_table(
    store: Store,
    name: str,
    df: DataFrame,
    checked_by: Callable[[Store, Row], Any] | None = None,
    **options: str,
) -> int:
    """Export ``df`` to the CSV folder ``name`` and return the row count.

    The folder is replaced only if the files pass round-trip validation. ``checked_by`` delegates
    validation to a stage that reads the files anyway. It receives the expected fingerprint, and its
    writes are committed atomically with the export.
    """
    with store.replacing_together() as transaction:
        with transaction.replacing(name) as folder:
            write = partial(csv_files.write_table, folder=folder, **options)
            fingerprint = inspection.fingerprint(
                df, write, csv_files.expected_round_trip_columns(df)
            )
        if checked_by:
            checked_by(transaction, fingerprint)
        else:
            round_trip_df = csv_files.read_table(store.spark, folder, dict(df.dtypes))
            _validate_export(folder, inspection.fingerprint(round_trip_df), fingerprint)
    return fingerprint.n_rows


@stage
def export(store: Store, plain_rows: int = PLAIN_EXPORT_ROWS) -> DataFrame:
    """Export the stored stage tables to ``csv/<table>``, validate them and write ``csv_manifest``.

    Tables with more than ``plain_rows`` rows are written as ``.csv.gz``.
    """

    def export_and_summarize(name: str) -> tuple[str, int, int]:
        df = store.read(name)
        options = {"compression": "gzip"} if df.count() > plain_rows else {}
        return name, len(df.columns), export_table(store, f"csv/{name}", df, **options)

    exports = [
        partial(export_and_summarize, name)
        for name in EXPORTED_TABLES
        if store.has(name)
    ]
    if not exports:
        raise MissingInputError(
            f"{store.root} holds no stage table; run the import stage first."
        )
    manifest = create_small_table(
        store.spark, run_concurrently(store.spark, *exports), _MANIFEST_SCHEMA
    )
    return store.write("csv_manifest", manifest.withColumn("is_intact", lit(True)))
