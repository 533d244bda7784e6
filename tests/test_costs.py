"""Regression tests that keep disk usage and per-task memory low as tables grow."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit, when

from tests.support import (
    assert_tables_equal,
    parse_timestamp,
    make_invoice_line,
    rows,
    run_sql,
    settings,
    table,
    write_tables,
)
from tillsight import session
from tillsight.incremental.features import CustomerFeatureState
from tillsight.incremental.reconciliation import reconcile
from tillsight.incremental.sales import SalesTable
from tillsight.models import recommendation, trees
from tillsight.models.scaler import Scaler
from tillsight.models.segments import SegmentModel
from tillsight.operators import cleaning, customers, purchases, retention
from tillsight.plans import catalog, ingestion, stages
from tillsight.plans.inputs import Inputs
from tillsight.sources.scratch import materialize, new_temp_path, write_partitioned
from tillsight.sources.store import Store
from tillsight.sources.tables import read_input
from tillsight.streaming.replay import replay
from tillsight.streaming.segments import CustomerClusters
from tillsight.streaming.timelines import CampaignConversions


@pytest.fixture(scope="module")
def sales(spark):
    """Return 120 sales lines across 40 invoices and 10 customers."""
    lines = [
        make_invoice_line(
            str(n // 3), n // 12, f"2021-01-{n // 3 % 28 + 1:02}", f"P{n % 3 + n // 24}"
        )
        for n in range(120)
    ]
    return materialize(cleaning.sales(table(spark, "invoice_lines", lines)))


@pytest.fixture
def shuffles_of(spark, capsys, monkeypatch):
    """Return a helper that lists a plan's shuffle keys and partition counts at ten rows per task."""
    monkeypatch.setattr(session, "GROUPED_ROWS", 10, raising=False)

    def get_shuffles(df):
        capsys.readouterr()
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain()
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        return re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)

    return get_shuffles


@pytest.fixture
def plans_run(spark):
    """Return a helper that captures the physical plans of all queries an action runs."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(50)
        return {
            run.executionId(): run for run in map(latest.apply, range(latest.size()))
        }

    def capture_plans(action):
        previous_runs = get_recent_executions()
        action()
        new_runs = (
            run
            for run_id, run in get_recent_executions().items()
            if run_id not in previous_runs
        )
        return re.sub(
            r"#\d+L?", "", "".join(run.physicalPlanDescription() for run in new_runs)
        )

    return capture_plans


@pytest.fixture
def shop_dir(spark, tmp_path):
    """Return an input directory with one invoice line in each of three months."""
    lines = [make_invoice_line(str(n), n, f"2021-0{n}-05") for n in (1, 2, 3)]
    return write_tables(tmp_path, invoice_lines=lines)


def count_scans(folder, plans):
    """Count the scans in ``plans`` whose path ends with the ``folder`` pattern."""
    return len(re.findall(rf"^Location: .*/{folder}\]$", plans, re.MULTILINE))


def test_reconcile_scans_source_only_to_compare_and_rebuild(spark, shop_dir, plans_run):
    lines = read_input(spark, shop_dir, "invoice_lines")
    sales_table = SalesTable(Store(spark))
    sales_table.load(lines.where("customer_id > 1"), "faulty")
    plans = plans_run(lambda: reconcile(sales_table, lines))
    assert count_scans("invoice_lines.parquet", plans) == 2
    plans = plans_run(lambda: reconcile(sales_table, lines))
    assert (
        count_scans("invoice_lines.parquet", plans),
        count_scans("sales", plans),
    ) == (1, 1)


def test_reconcile_diff_parallelism_scales_with_row_count(spark, monkeypatch):
    store = Store(spark)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    lines = table(
        spark,
        "invoice_lines",
        [make_invoice_line("1", 1, "2021-01-01")] * 2 * num_tasks,
    )
    original_write, min_partitions = store.write, {}

    def spy_write(name, df):
        min_partitions[name] = spark.conf.get("spark.sql.files.minPartitionNum", None)
        return original_write(name, df)

    monkeypatch.setattr(store, "write", spy_write)
    with settings(spark, {session.TASK_ROWS_KEY: "2"}):
        reconcile(SalesTable(store), lines)
    assert min_partitions == {
        "sales_differences": str(num_tasks),
        "sales_reconciliation": None,
    }


def test_monthly_checksums_use_integer_sums_of_precomputed_hashes(
    spark, shop_dir, plans_run
):
    lines = read_input(spark, shop_dir, "invoice_lines")
    plans = plans_run(lambda: reconcile(SalesTable(Store(spark)), lines))
    aggregates = "".join(re.findall(r"^Functions .*", plans, re.MULTILINE))
    assert "xxhash64" in plans and "xxhash64" not in aggregates
    assert "hash_0" in aggregates and not re.search(r"hash_\d as decimal", aggregates)


def test_new_batch_is_scanned_once_and_checksummed_in_write_stage(
    spark, shop_dir, plans_run
):
    lines = read_input(spark, shop_dir, "invoice_lines")
    sales_table = SalesTable(Store(spark))
    plans = plans_run(lambda: sales_table.load(lines, "first"))
    assert count_scans("invoice_lines.parquet", plans) == 1
    assert (
        plans.index("WriteFiles")
        < plans.index("CollectMetrics")
        < plans.index("Exchange")
    )
    plans = plans_run(lambda: sales_table.load(lines, "first"))
    assert (
        count_scans("invoice_lines.parquet", plans) == 1 and "WriteFiles" not in plans
    )


def test_csv_export_scans_input_once_and_validates_output(spark, shop_dir, plans_run):
    plans = plans_run(lambda: ingestion.export_sales_csv(spark, shop_dir))
    assert count_scans("invoice_lines.parquet", plans) == 1
    assert count_scans("sales_csv/v000001", plans) == 1


def test_csv_reimport_scans_input_and_csv_files_once_each(spark, shop_dir, plans_run):
    plans = plans_run(lambda: ingestion.reimport_raw_csv(spark, shop_dir).collect())
    assert count_scans("invoice_lines.parquet", plans) == 1
    assert count_scans("csv/raw_lines/v000001", plans) == 1


def test_only_large_stage_tables_are_exported_compressed(spark):
    store = Store(spark)
    lines = table(
        spark,
        "invoice_lines",
        [make_invoice_line(str(n), n, "2021-01-01") for n in range(9)],
    )
    store.write("raw_lines", lines)
    store.write("return_lines", lines.limit(5))
    manifest = stages.export(store, plain_rows=5)
    assert rows(manifest, "table_name", "n_rows") == [
        ("raw_lines", 9),
        ("return_lines", 5),
    ]
    for name, suffix in (("raw_lines", ".gz"), ("return_lines", ".csv")):
        files = Path(store.location(f"csv/{name}")).glob("part-*")
        assert {file.suffix for file in files} == {suffix}


def test_recommend_shuffles_purchased_products_but_not_candidate_scores(
    sales, shuffles_of
):
    assert shuffles_of(recommendation.recommend(sales)) == ["customer_id, 36"]


def test_replenishments_use_one_shuffle_sized_by_row_count(sales, shuffles_of):
    assert shuffles_of(retention.replenishments_due(sales)) == [
        "customer_id, stock_code, 12"
    ]


def test_partitioned_write_and_sales_load_do_not_sort(spark, sales, plans_run):
    lines = sales.withColumn("received_at", col("invoice_date"))
    for write in (
        lambda: write_partitioned(
            lines, col("day") % 13, new_temp_path(spark, "uploads")
        ),
        lambda: SalesTable(Store(spark)).load(lines, "first"),
    ):
        plans = plans_run(write)
        assert "WriteFiles" in plans and not re.search(r"\bSort\b", plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_large_batch_merges_with_existing_codes_in_one_shuffle(
    spark, sales, plans_run, monkeypatch
):
    state = CustomerFeatureState(Store(spark))
    in_first_batch = F.hash("invoice_no", "stock_code") % 2 == 0
    state.merge(sales.where(in_first_batch), 0)
    monkeypatch.setattr(session, "GROUPED_ROWS", 10, raising=False)
    no_broadcast_conf = {
        session.BROADCAST_ROWS_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, {**no_broadcast_conf, "spark.sql.adaptive.enabled": "false"}):
        plans = plans_run(lambda: state.merge(sales.where(~in_first_batch), 1))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(customer_id, is_invoice, code, (\d+)\)", plans
    )
    assert int(num_partitions) > session.get_parallelism(spark)
    assert rows(state.features()) == rows(customers.customer_features(sales))


def test_preprocess_avoids_sorts_and_sizes_shuffle_by_row_count(
    spark, sales, plans_run, monkeypatch
):
    monkeypatch.setattr(session, "GROUPED_ROWS", 10, raising=False)
    plans = plans_run(lambda: stages.preprocess(Store(spark), sales))
    assert "hashpartitioning(customer_id, stock_code, 12)" in plans
    assert not re.search(r"\bSort\b", plans)


@pytest.fixture
def without_fits(sales, monkeypatch):
    """Patch jobs to read the ``sales`` fixture and skip tree model training."""
    monkeypatch.setattr(Inputs, "sales", lambda _: sales)
    monkeypatch.setattr(trees, "_fit", lambda *_: trees.UntrainedModel())


@pytest.mark.parametrize(
    "name",
    [
        "promote_repurchase_model",
        "repurchase_backtest",
        "score_customers",
    ],
)
def test_model_job_aggregates_purchases_without_sorting(
    spark, without_fits, plans_run, name
):
    plans = plans_run(lambda: catalog.discover_jobs()[name](spark, "unused").collect())
    assert "is_invoice" in plans and "SortAggregate" not in plans


def test_batch_merge_shuffles_codes_without_amount_columns(spark, sales, plans_run):
    state = CustomerFeatureState(Store(spark))
    with settings(
        spark, {session.BROADCAST_ROWS_KEY: "0", "spark.sql.adaptive.enabled": "false"}
    ):
        plans = plans_run(lambda: state.merge(sales, 0))
    code_shuffle_pattern = r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(customer_id, is_invoice, code"
    assert re.findall(code_shuffle_pattern, plans) == [
        "customer_id, is_invoice, code, is_new"
    ]
    assert rows(state.features()) == rows(customers.customer_features(sales))


def test_dashboard_charts_skip_first_invoice_aggregation(
    spark, sales, without_fits, plans_run, monkeypatch
):
    model = SegmentModel.numbered(
        Scaler.fit(customers.customer_features(sales)), np.eye(2, 7)
    )
    monkeypatch.setattr(Inputs, "segment_model", lambda _: model)
    plans = plans_run(
        lambda: catalog.discover_jobs()["publish_dashboard_charts"](spark, "unused")
    )
    assert "is_invoice" in plans and "min(CASE WHEN is_invoice" not in plans


def make_mixed_lines():
    """Build 60 lines with repeated products, several invoices per purchase and some non-sales."""
    return [
        make_invoice_line(
            str(n % 7),
            n % 3,
            f"2021-01-0{n % 4 + 1}",
            f"P{n % 8}",
            n % 9,
            f"{n + 1}.125",
        )
        for n in range(60)
    ]


@pytest.fixture
def tasks_of_ten_rows(spark, monkeypatch):
    """Size aggregations at ten rows per task, and disable AQE and row-count-based broadcasts."""
    monkeypatch.setattr(session, "GROUPED_ROWS", 10)
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false", session.BROADCAST_ROWS_KEY: "0"}
    ):
        yield


def find_shuffles(plans):
    return re.findall(r"Arguments: hashpartitioning\((.*), (\d+)\)", plans)


def test_model_purchases_use_one_shuffle_sized_by_row_count(
    spark, tmp_path, plans_run, tasks_of_ten_rows
):
    inputs = Inputs(
        spark, write_tables(tmp_path / "shop 1+1", invoice_lines=make_mixed_lines() * 2)
    )
    assert find_shuffles(plans_run(inputs.model_purchases)) == [
        ("customer_id, invoice_date", str(max(12, session.get_parallelism(spark))))
    ]
    assert rows(inputs.model_purchases()) == rows(inputs.purchases().drop("invoice_no"))


def test_training_shuffles_products_once_without_amount_columns(
    spark, without_fits, plans_run, tasks_of_ten_rows
):
    store = Store(spark)
    lines = table(spark, "invoice_lines", make_mixed_lines() * 2)
    sales_df = store.write("clean_sales", cleaning.sales(lines))
    plans = plans_run(lambda: stages.train(store))
    product_shuffle_pattern = (
        r"Input \[\d+\]: \[(.*code.*)\]\nArguments: hashpartitioning\((.*), \d+\)"
    )
    assert re.findall(product_shuffle_pattern, plans) == [
        ("customer_id, invoice_date, stock_code", "customer_id, invoice_date")
    ]
    expected = purchases.prediction_data(
        materialize(purchases.purchase_events(sales_df))
    )
    assert store.read("prediction_data").dtypes == expected.dtypes
    assert rows(store.read("prediction_data")) == rows(expected)


@pytest.mark.parametrize("has_large_account", [False, True])
def test_only_codes_in_skewed_buckets_are_shuffled_twice(
    spark, sales, plans_run, has_large_account
):
    replicated_df = sales.withColumn("copy", expr("explode(sequence(0, 199))"))
    hot_key = when(lit(has_large_account) & (col("copy") < 50), -1)
    large_df = replicated_df.withColumn(
        "customer_id", hot_key.otherwise(expr("customer_id + 10 * copy"))
    )
    large_df, in_first_batch = (
        materialize(large_df),
        F.hash("invoice_no", "stock_code", "copy") % 2 == 0,
    )
    state = CustomerFeatureState(Store(spark))
    with settings(spark, {session.BROADCAST_ROWS_KEY: "0"}):
        state.merge(large_df.where(in_first_batch), 0)
        plans = plans_run(lambda: state.merge(large_df.where(~in_first_batch), 1))
    code_shuffle_pattern = (
        r"Input .*\bcode\b.*\nArguments: hashpartitioning\((?:cast\()?(\w+)"
    )
    shuffle_keys = set(re.findall(code_shuffle_pattern, plans))
    assert shuffle_keys == (
        {"pmod", "customer_id", "bucket"} if has_large_account else {"pmod"}
    )
    assert rows(state.features()) == rows(customers.customer_features(large_df))
    customer_files = (
        state.counted.read_batch(1).select("customer_id", input_file_name()).distinct()
    )
    assert (
        customer_files.count()
        == customer_files.select("customer_id").distinct().count()
    )


def test_replay_input_files_are_complete_and_zstd_compressed(spark, sales, tmp_path):
    inputs = Inputs(spark, write_tables(tmp_path, invoice_lines=make_mixed_lines()))
    store = Store(spark)
    model = SegmentModel.numbered(
        Scaler.fit(customers.customer_features(sales)), np.eye(2, 7)
    )
    clustered = replay(CustomerClusters(store, model), inputs.data_dir, deliveries=2)
    files = [
        str(file)
        for file in Path(store.path("inbox").removeprefix("file:")).rglob("part-*")
    ]
    assert files and all(file.endswith(".zstd.parquet") for file in files)
    assert rows(spark.read.parquet(*files)) == rows(inputs.table("invoice_lines"))
    assert rows(clustered) == rows(model.assign(inputs.features()).drop("distance"))


@pytest.mark.parametrize("task_rows", ["16", "200000"])
def test_conversion_matching_partitions_scale_with_history_size(
    spark, tmp_path, plans_run, tasks_of_ten_rows, task_rows
):
    lines = [
        make_invoice_line(str(n), n % 7, f"2021-02-{n % 23 + 1:02}") for n in range(140)
    ]
    contacts = [
        (n, 1, n % 8, parse_timestamp(f"2021-01-{n % 29 + 1:02}")) for n in range(140)
    ]
    late_lines = [make_invoice_line("0", 1, "2021-01-15")]
    job = CampaignConversions(Store(spark))

    def store_batch(batch_lines, batch_contacts, batch_id):
        sales_df = cleaning.sales(table(spark, "invoice_lines", batch_lines))
        events_df = table(spark, "campaign_contacts", batch_contacts).unionByName(
            sales_df, True
        )
        job.store_batch(events_df, batch_id)

    with settings(
        spark, {session.TASK_ROWS_KEY: task_rows, session.SHUFFLE_PARTITIONS_KEY: "2"}
    ):
        store_batch(lines, contacts, 0)
        plans = plans_run(
            lambda: (store_batch(late_lines, contacts[:2], 1), job.result().collect())
        )
    # Only per-batch aggregates and sampled range boundaries use the session's fixed partition count.
    assert {
        keys
        for keys, num_partitions in find_shuffles(plans)
        if int(num_partitions) < 14
    } == {
        "contact_id, campaign_id, customer_id, sent_at, invoice_date",
        *(("customer_id", "customer_id, _slice") if task_rows == "16" else ()),
    }
    assert max(int(num_partitions) for _, num_partitions in find_shuffles(plans)) >= 29
    full_data_dir = write_tables(
        tmp_path, invoice_lines=lines + late_lines, campaign_contacts=contacts
    )
    assert_tables_equal(
        job.result().toArrow(), run_sql(full_data_dir, "stream_campaign_conversions")
    )
