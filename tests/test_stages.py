"""Tests for batch pipeline stages, restarts and the CLI."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_invoice_line, rows, write_tables
from tillsight import cli
from tillsight.errors import MissingInputError
from tillsight.incremental.sales import SalesTable
from tillsight.models.purchase import PurchaseModels
from tillsight.plans import catalog, stages
from tillsight.plans.inputs import Inputs
from tillsight.sources.store import Store


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    ("stage", "message"),
    [
        ("preprocess", "'raw_lines'; run the import stage"),
        ("segment", "'customer_features'; run the preprocess stage"),
        ("train", "'clean_sales'; run the preprocess stage"),
        ("score", "'repurchase_model', 'next_value_model'; run the train stage"),
        ("score_customers", "'next_value_model'; run the train stage"),
        (
            "publish_charts",
            "'clustered_customers', 'rfm_results'; run the segment stage",
        ),
        ("import_export", "'csv/raw_lines'; run the export stage"),
        ("export", "no stage table; run the import stage"),
    ],
)
def test_missing_input_error_names_upstream_stage(spark, tiny_dir, stage, message):
    with pytest.raises(MissingInputError, match=message):
        cli.STAGES[stage](Store(spark), Inputs(spark, tiny_dir))


def test_publish_writes_nothing_when_an_input_is_missing(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    store = Store(spark)
    stages.describe_clusters(store, inputs.clustered())
    versions_before = store.versions("*")
    with pytest.raises(MissingInputError, match="lacks 'rfm_results';"):
        stages.publish(store, inputs.table("playbook_actions"))
    assert store.versions("*") == versions_before


def test_cli_runs_stages_and_jobs(spark, tiny_dir, tmp_path, capsys):
    path_args = ["--data", tiny_dir, "--out", str(tmp_path)]
    assert cli.main(["stage", "preprocess", *path_args]) == 1
    assert "run the import stage first" in capsys.readouterr().err
    for command in (
        ["stage", "import"],
        ["stage", "preprocess"],
        ["job", "segment_distribution"],
    ):
        assert cli.main([*command, *path_args]) == 0
    assert "Champions" in capsys.readouterr().out
    store = Store(spark, str(tmp_path))
    assert store.has("customer_features") and store.has("results/segment_distribution")


def test_uploads_are_applied_once_and_in_order(spark, tmp_path, capsys):
    store = Store(spark, f"{tmp_path}/out")

    def run_upload(batch_id):
        lines = [make_invoice_line(str(batch_id), 1, "2021-01-01")]
        data_dir = write_tables(tmp_path / str(batch_id), invoice_lines=lines)
        return cli.main(
            ["upload", str(batch_id), "--data", data_dir, "--out", store.root]
        )

    assert [run_upload(batch_id) for batch_id in (1, 5, 1, 5, 3)] == [0, 0, 0, 0, 1]
    assert "out of order" in capsys.readouterr().err
    assert rows(SalesTable(store).read(), "invoice_no") == [("1",), ("5",)]
    assert rows(store.read("customer_features"), "frequency", "monetary") == [(2, 10.0)]


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert re.findall("^### (.+)", jobs_doc, re.MULTILINE) == list(
        catalog.discover_jobs()
    )


def test_cli_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.discover_jobs()
    )
