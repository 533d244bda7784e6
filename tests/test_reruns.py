"""Tests for rerunning jobs into the same output directory after input changes or failures."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward_shop import write_shop_dataset
from tests.support import (
    assert_tables_equal,
    failing_at,
    make_invoice_line,
    rows,
    run_sql,
    table,
    write_rows,
    write_tables,
)
from tillsight.errors import TillsightError
from tillsight.incremental.reconciliation import reconcile
from tillsight.incremental.sales import SalesTable
from tillsight.operators import cleaning
from tillsight.operators.inspection import signature
from tillsight.plans import batch_run, ingestion, segmentation, updates
from tillsight.sources.schemas import SALE_SCHEMA
from tillsight.sources.store import COMMITS_DIR, Store

INITIAL_LINES = [
    make_invoice_line("1", 1, "2021-01-05"),
    make_invoice_line("2", 2, "2021-04-05"),
    make_invoice_line("3", 1, "2021-07-05"),
]
LATE_ARRIVING_LINE = make_invoice_line("4", 3, "2021-03-05", price="7")

# Synthetic edge cases: nulls, empty strings, duplicates and a 34-digit total.
EDGE_CASE_LINES = [
    make_invoice_line(None, 1, "2021-01-05"),
    make_invoice_line("5", None, "2021-01-05"),
    make_invoice_line("5", 1, None, received="2021-01-05"),
    make_invoice_line("5", 1, "2021-01-05", description=None),
    *[make_invoice_line("5", 1, "2021-01-05", description="", price="0.001")] * 3,
    *[
        make_invoice_line(
            "6", 1, "2021-02-05", quantity=10**17 + 1, price="99999999999999.999"
        )
    ]
    * 2,
]


@pytest.mark.parametrize("name", ["load_sales_increments", "upsert_customer_features"])
def test_rerun_ingests_late_line_for_already_loaded_quarter(spark, tmp_path, name):
    job = getattr(updates, name)
    out_dir = f"{tmp_path}/out"
    job(spark, write_tables(tmp_path / "in", invoice_lines=INITIAL_LINES), out_dir)
    data_dir = write_tables(
        tmp_path / "in", invoice_lines=[*INITIAL_LINES, LATE_ARRIVING_LINE]
    )
    assert_tables_equal(
        job(spark, data_dir, out_dir).toArrow(), run_sql(data_dir, name)
    )


def test_batch_missing_previously_loaded_sales_is_rejected(spark):
    sales = SalesTable(Store(spark))
    sales.load(table(spark, "invoice_lines", INITIAL_LINES), "all")
    with pytest.raises(TillsightError, match="'all' was loaded with other sales"):
        sales.load(table(spark, "invoice_lines", [LATE_ARRIVING_LINE]), "all")
    assert sales.read().count() == len(INITIAL_LINES)


@pytest.mark.parametrize(
    "records",
    [[], EDGE_CASE_LINES[:4], EDGE_CASE_LINES],
    ids=["no lines", "no sales", "odd lines"],
)
def test_loading_empty_or_edge_case_batch_is_idempotent(spark, records):
    sales = SalesTable(Store(spark))
    lines = table(spark, "invoice_lines", records)
    assert [sales.load(lines, "odd") for _ in range(2)] == [True, False]
    assert sales.content_of("odd") == signature(cleaning.sales(lines, "received_at"))
    assert rows(sales.read(), *SALE_SCHEMA) == rows(cleaning.sales(lines))


def test_batch_id_conflicts_between_uploads_and_rebuilds_are_rejected(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoice_lines=INITIAL_LINES)
    store = Store(spark)
    upload_df = table(spark, "invoice_lines", [LATE_ARRIVING_LINE])
    updates.upsert_customer_features(spark, data_dir, store.root)
    with pytest.raises(TillsightError, match="Number 1 was used for other sales"):
        updates.apply_upload(store, upload_df, 1)
    assert SalesTable(store).read().isEmpty()
    assert rows(updates.apply_upload(store, upload_df, 2), "customer_id") == [
        (1,),
        (2,),
        (3,),
    ]
    with pytest.raises(TillsightError, match="holds other batches"):
        updates.upsert_customer_features(spark, data_dir, store.root)


@pytest.mark.parametrize(
    ("job", "marker"),
    [
        (ingestion.build_customer_features, "return_lines"),
        (segmentation.refresh_dashboard_tables, "overview"),
    ],
)
def test_failure_between_commit_markers_keeps_previous_table_versions(
    spark, tmp_path, job, marker
):
    data_dir = write_shop_dataset(tmp_path, invoice_lines=INITIAL_LINES)
    store = Store(spark)
    job(spark, data_dir, store.root)
    versions_before = store.versions("*")
    for injected_failure in (
        failing_at(marker, after_commit=True),
        failing_at(COMMITS_DIR),
    ):
        with injected_failure:
            job(spark, data_dir, store.root)
        assert store.versions("*") == versions_before
    job(spark, data_dir, store.root)
    assert store.versions("*") == dict.fromkeys(versions_before, "v000004")


def test_reconcile_overwrites_only_mismatched_month_partitions(spark):
    sales = SalesTable(Store(spark))
    modified_line = make_invoice_line("2", 2, "2021-04-05", description="Mug")
    extra_line = make_invoice_line("9", 9, "2021-09-09")
    sales.load(
        table(
            spark,
            "invoice_lines",
            [INITIAL_LINES[0], modified_line, INITIAL_LINES[2], extra_line],
        ),
        "faulty",
    )
    source_df = table(
        spark, "invoice_lines", [*INITIAL_LINES, INITIAL_LINES[2], LATE_ARRIVING_LINE]
    )
    january_files = set(Path(sales.path, "year=2021/month=1").rglob("*"))
    rows_before = rows(sales.read())
    with failing_at("sales_repairs"):
        reconcile(sales, source_df)
    assert rows(sales.read()) == rows_before

    assert rows(reconcile(sales, source_df).drop("year")) == [
        (1, 1, 1, 0, 0, False, Decimal(5), Decimal(5)),
        (3, 1, 0, 1, 0, True, Decimal(0), Decimal(7)),
        (4, 1, 1, 1, 1, True, Decimal(5), Decimal(5)),
        (7, 2, 1, 1, 0, True, Decimal(5), Decimal(10)),
        (9, 0, 1, 0, 1, True, Decimal(5), Decimal(0)),
    ]
    assert sales.store.read("sales_differences").count() == 5
    assert rows(sales.read(), *SALE_SCHEMA) == rows(cleaning.sales(source_df))
    assert set(Path(sales.path, "year=2021/month=1").rglob("*")) == january_files
    assert reconcile(sales, source_df).where("repaired").isEmpty()
    sales.load(table(spark, "invoice_lines", [LATE_ARRIVING_LINE]), "later")
    assert sales.read().where("month = 3").count() == 2


def test_reconcile_commits_only_after_differences_are_written(spark):
    sales = SalesTable(Store(spark))
    source_df = table(spark, "invoice_lines", [LATE_ARRIVING_LINE])
    with failing_at("sales_differences"):
        reconcile(sales, source_df)
    assert sales.read().isEmpty()
    assert rows(reconcile(sales, source_df), "missing_lines", "revenue_after") == [
        (1, Decimal(7))
    ]


@pytest.mark.parametrize(
    ("loaded", "offered"),
    [
        ([], []),
        ([], EDGE_CASE_LINES),
        (EDGE_CASE_LINES, []),
        (EDGE_CASE_LINES[:5] + EDGE_CASE_LINES[7:] * 2, EDGE_CASE_LINES),
    ],
    ids=["both empty", "table empty", "source empty", "other repeats"],
)
def test_reconcile_report_matches_table_contents_for_edge_cases(spark, loaded, offered):
    sales = SalesTable(Store(spark))
    lines = table(spark, "invoice_lines", offered)
    sales.load(table(spark, "invoice_lines", loaded), "faulty")
    target_counts = Counter(rows(sales.read(), *SALE_SCHEMA))
    source_counts = Counter(rows(cleaning.sales(lines)))
    report = reconcile(sales, lines)

    missing_rows = [
        (*sale, count, 0) for sale, count in (source_counts - target_counts).items()
    ]
    extra_rows = [
        (*sale, 0, count) for sale, count in (target_counts - source_counts).items()
    ]
    assert rows(sales.store.read("sales_differences")) == sorted(
        missing_rows + extra_rows
    )
    assert Counter(rows(sales.read(), *SALE_SCHEMA)) == source_counts
    revenue_by_month = dict(rows(sales.monthly_summary(), "month", "revenue"))
    months = (1, 2) if loaded or offered else ()
    assert rows(report, "month", "revenue_after") == [
        (month, revenue_by_month.get(month, 0)) for month in months
    ]
    assert dict(report.dtypes)["revenue_after"] == "decimal(38,3)"


def test_rerun_recognises_input_paths_with_special_characters(spark, tmp_path):
    input_dir = tmp_path / "my shop 100%"
    write_rows(
        input_dir / "lines [1].parquet",
        "invoice_lines",
        [make_invoice_line("1", 1, "2023-01-05")],
    )
    lines = spark.read.parquet(str(input_dir))
    store = Store(spark, tmp_path / "my results")
    runs = [
        batch_run.build_missing_tables(store, lines, ["clean_sales"]) for _ in range(2)
    ]
    assert [run["clean_sales"] for run in runs] == [False, True]
