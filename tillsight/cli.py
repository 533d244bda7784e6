"""Command-line interface for running jobs, batch stages and streams, and applying uploads."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import TillsightError
from tillsight.incremental.reconciliation import reconcile
from tillsight.incremental.sales import SalesTable
from tillsight.models.purchase import PurchaseModels, restore_classifier
from tillsight.models.trees import FOREST_DEPTH
from tillsight.operators.rfm import METRICS
from tillsight.plans import catalog, stages, updates
from tillsight.plans.inputs import Inputs
from tillsight.session import build_session
from tillsight.sources.csv_files import read_source_lines
from tillsight.sources.schemas import FEATURES
from tillsight.sources.store import Store
from tillsight.streaming.ingestion import FileIngestion
from tillsight.streaming.job import StreamJob
from tillsight.streaming.revenue import DailyRevenue
from tillsight.streaming.scores import BandMonitor, RequestScoring
from tillsight.streaming.segments import CentreUpdates, CustomerClusters
from tillsight.streaming.timelines import (
    ActivePeriods,
    CampaignConversions,
    RepurchaseLabels,
)

STAGES: dict[str, Callable[..., DataFrame | None]] = {
    "import": lambda store, inputs: stages.import_lines(
        store, read_source_lines(inputs.spark, inputs.data_dir)
    ),
    "import_export": lambda store, _: stages.import_export(store),
    "preprocess": lambda store, _: stages.preprocess(store),
    "segment": lambda store, _: stages.segment(store),
    "train": lambda store, _, max_depth=FOREST_DEPTH: stages.train(store, max_depth),
    "publish": lambda store, inputs, metrics=FEATURES: stages.publish(
        store, inputs.table("playbook_actions"), metrics
    ),
    "publish_charts": lambda store, _, metrics=METRICS: stages.publish_charts(
        store, metrics
    ),
    "score": lambda store, inputs: stages.score(
        store, inputs.table("scoring_requests"), inputs.table("playbook_actions")
    ),
    "score_customers": lambda store, _: stages.score_customers(store),
    "export": lambda store, _: stages.export(store),
}

STREAMS: dict[str, Callable[[Store, Inputs], StreamJob]] = {
    "ingest_files": lambda store, _: FileIngestion(store),
    "daily_revenue": lambda store, _: DailyRevenue(store),
    "customer_clusters": lambda store, inputs: CustomerClusters(
        store, inputs.segment_model()
    ),
    "update_centres": lambda store, inputs: CentreUpdates(
        store, inputs.segment_model()
    ),
    "repurchase_labels": lambda store, _: RepurchaseLabels(store),
    "active_spells": lambda store, _: ActivePeriods(store),
    "campaign_conversions": lambda store, _: CampaignConversions(store),
    "score_requests": lambda store, _: RequestScoring(
        store, PurchaseModels.load(store)
    ),
    "band_monitor": lambda store, _: BandMonitor(store),
}


def _parse_settings(
    function: Callable, assignments: Sequence[str]
) -> dict[str, int | list[str]]:
    """Parse ``name=value`` strings into kwargs for the function's integer and list parameters."""
    defaults = {
        name: p.default for name, p in inspect.signature(function).parameters.items()
    }
    settings: dict[str, int | list[str]] = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if isinstance(defaults.get(name), tuple):
            settings[name] = value.split(",") if value else []
        elif isinstance(defaults.get(name), int) and value.isdecimal():
            settings[name] = int(value)
        else:
            supported = [
                name
                for name, default in defaults.items()
                if isinstance(default, int | tuple)
            ]
            raise TillsightError(
                f"Cannot set {name} to '{value}'; the settings are {supported}."
            )
    return settings


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = catalog.discover_jobs()[options.name]
    out_dir_args = (
        [options.out] if "out_dir" in inspect.signature(job).parameters else []
    )
    result = job(
        spark, options.data, *out_dir_args, **_parse_settings(job, options.set)
    )
    if options.out:
        return Store(spark, options.out).write(f"results/{options.name}", result)
    return result


def _run_stage(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    stage = STAGES[options.name]
    store = Store(spark, options.out)
    return stage(
        store, Inputs(spark, options.data), **_parse_settings(stage, options.set)
    )


def _apply_upload(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines = Inputs(spark, options.data).table("invoice_lines")
    return updates.apply_upload(Store(spark, options.out), lines, options.number)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines = Inputs(spark, options.data).table("invoice_lines")
    return reconcile(SalesTable(Store(spark, options.out)), lines)


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    restore_classifier(Store(spark, options.out), options.version)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = Store(spark, options.out)
    job = STREAMS[options.name](store, Inputs(spark, options.data))
    inbox = options.inbox or store.path("inbox")
    if options.every:
        job.start(inbox, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(inbox)
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(
        command: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(command, help=help_text)
        subparser.add_argument("--data", default=".", help="folder of the input tables")
        subparser.add_argument(
            "--out", required=command != "job", help="folder of tables and models"
        )
        subparser.set_defaults(run=handler, name=command)
        return subparser

    job = add_command("job", _run_job, "run a job from its input tables")
    job.add_argument("name", choices=list(catalog.discover_jobs()), metavar="NAME")
    stage = add_command(
        "stage", _run_stage, "run one stage on what earlier stages stored"
    )
    stage.add_argument("name", choices=list(STAGES))
    upload = add_command(
        "upload",
        _apply_upload,
        "add new invoice lines to the stored sales and features",
    )
    upload.add_argument(
        "number", type=int, help="higher than that of any earlier upload"
    )
    for subparser in (job, stage):
        subparser.add_argument(
            "--set", action="append", default=[], metavar="NAME=VALUE"
        )
    add_command("reconcile", _reconcile, "repair the stored sales from the whole input")
    restore = add_command(
        "restore", _restore, "put an earlier repurchase classifier back in force"
    )
    restore.add_argument(
        "version", help="its folder below OUT/repurchase_model, such as v000001"
    )
    stream = add_command("stream", _run_stream, "process newly arrived files")
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument(
        "--inbox", help="folder in which files arrive (default: OUT/inbox)"
    )
    stream.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    try:
        result = options.run(build_session(f"tillsight {options.name}"), options)
    except TillsightError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show()
    return 0
