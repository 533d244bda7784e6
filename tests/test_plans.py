"""Test the query plan shapes and scan volumes that determine cost at scale."""

import re
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import count_scanned_rows, settings
from tillsight.functions.dates import shop_time
from tillsight.models.scaler import Scaler
from tillsight.models.segments import SegmentModel
from tillsight.operators import clusters
from tillsight.plans import catalog
from tillsight.plans.inputs import Inputs
from tillsight.sources import csv_files
from tillsight.sources.batches import AppendTable
from tillsight.sources.store import Store
from tillsight.sources.tables import read_input, create_small_table

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_filters_are_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(Inputs(spark, tiny_dir).sales())
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    for condition in (
        "IsNotNull(country)",
        "GreaterThan(quantity,0)",
        "GreaterThan(unit_price,0",
    ):
        assert condition in pushed_filters
    assert "received_at" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_sales", 0),
        ("table_preview", 0),
        ("table_profile", 1),
        ("encode_scoring_requests", 1),
        ("cleaning_audit", 2),
        ("purchase_events", 2),
        ("customer_net_value", 2),
        ("revenue_rollup", 3),
    ],
)
def test_job_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, tiny_dir, plan_of, name, shuffles
):
    operators = extract_operators(
        plan_of(catalog.discover_jobs()[name](spark, tiny_dir))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [
        operator for operator in operators if re.search("Python|Arrow|Pandas", operator)
    ]


@pytest.mark.parametrize("name", ["match_cancellations", "score_gains"])
def test_time_based_matching_avoids_cross_and_non_equi_joins(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(catalog.discover_jobs()[name](spark, tiny_dir))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan)
    )
    assert set(re.findall("Join condition: (.*)", plan)) <= {"None"}


def test_codegen_methods_stay_within_jit_size_limit(spark, tiny_dir, plan_of):
    inputs = Inputs(spark, tiny_dir)
    features = inputs.features()
    model = SegmentModel.numbered(Scaler.fit(features), np.arange(350.0).reshape(50, 7))
    for df in (
        clusters.compute_statistics(model.assign(features)),
        csv_files.select_valid_lines(
            csv_files.parse_lines(inputs.table("export_lines"))
        ),
    ):
        sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", plan_of(df, "codegen"))
        assert sizes and all(0 < int(size) <= JIT_METHOD_SIZE_LIMIT for size in sizes)


def test_reading_recent_rows_skips_old_batches(spark):
    schema = {"sold_at": "timestamp_ntz"}
    start_time = datetime(2021, 1, 1)
    log = AppendTable(Store(spark), "log", schema, time="sold_at")
    for day in range(4):
        timestamps = [
            (start_time + timedelta(days=day, hours=hour),) for hour in range(24)
        ]
        log.add(create_small_table(spark, timestamps, schema), day)
    recent = log.read(after=shop_time(start_time + timedelta(days=3, hours=20)))
    assert recent.count() == 3 and count_scanned_rows(recent) == 24


@pytest.mark.parametrize(
    "name",
    [
        "build_customer_features",
        "export_stage_tables",
        "publish_dashboard_charts",
        "recommend_products",
        "replenishment_reminders",
        "segment_top_products",
        "unusual_sale_lines",
    ],
)
def test_multi_step_job_reads_each_raw_line_once(spark, tiny_dir, monkeypatch, name):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_read_input(spark, data_dir, table):
        df = read_input(spark, data_dir, table)
        return df.mapInArrow(count_rows, df.schema) if table == "invoice_lines" else df

    for module in ("inputs", "ingestion"):
        monkeypatch.setattr(f"tillsight.plans.{module}.read_input", spy_read_input)
    catalog.discover_jobs()[name](spark, tiny_dir).collect()
    assert rows_read.value == read_input(spark, tiny_dir, "invoice_lines").count()
