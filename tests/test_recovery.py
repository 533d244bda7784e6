"""Tests for late data, replays and partial failures in incremental and streaming jobs."""

import gzip
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.awkward_shop import HEADER
from tests.support import (
    assert_tables_equal,
    parse_timestamp,
    failing_at,
    make_invoice_line,
    rows,
    count_scanned_rows,
    run_sql,
    settings,
    table,
    write_rows,
    write_tables,
)
from tillsight.errors import TillsightError
from tillsight.incremental.features import CustomerFeatureState
from tillsight.incremental.sales import SalesTable
from tillsight.incremental.segment_history import SegmentHistory
from tillsight.models.scaler import Scaler
from tillsight.models.segments import SegmentModel
from tillsight.operators import cleaning
from tillsight.plans import live, updates
from tillsight.sources import filesystem
from tillsight.sources.batches import collect_bucket_ids
from tillsight.sources.scratch import materialize
from tillsight.sources.store import Store
from tillsight.sources.tables import create_small_table
from tillsight.streaming.ingestion import FileIngestion
from tillsight.streaming.revenue import DailyRevenue
from tillsight.streaming.scores import BandMonitor
from tillsight.streaming.segments import CentreUpdates
from tillsight.streaming.timelines import (
    ActivePeriods,
    CampaignConversions,
    RepurchaseLabels,
)


class StreamHarness:
    """Restarts a streaming job on each run, reusing the same input directory and store."""

    def __init__(self, spark, folder, job_class, *job_args):
        self.inbox, self.files = f"{folder}/inbox", 0
        self.new_job = lambda: job_class(Store(spark, f"{folder}/out"), *job_args)

    def run(self, **tables):
        for name, records in tables.items():
            self.files += 1
            write_rows(f"{self.inbox}/{name}/{self.files}.parquet", name, records)
        job = self.new_job()
        job.catch_up(self.inbox)
        return job


def test_interrupted_and_replayed_loads_do_not_create_duplicates(spark, tmp_path):
    sales = SalesTable(Store(spark, str(tmp_path)))
    first_batch = [
        make_invoice_line("1", 1, "2021-01-05"),
        make_invoice_line("2", 1, "2021-02-05"),
    ]
    second_batch = table(
        spark,
        "invoice_lines",
        [make_invoice_line("3", 1, "2021-02-06", received="2021-04-01")] * 2,
    )
    sales.load(table(spark, "invoice_lines", first_batch), "first")
    january_files = set(Path(sales.path, "year=2021/month=1").rglob("*"))

    with failing_at("second"):
        sales.load(second_batch, "second")
    assert sales.read().count() == 2
    assert sales.load(second_batch, "second") and not sales.load(second_batch, "second")
    assert rows(
        sales.monthly_summary(), "month", "n_lines", "late_lines", "n_batches"
    ) == [
        (1, 1, 0, 1),
        (2, 3, 2, 2),
    ]
    assert (
        january_files
        and set(Path(sales.path, "year=2021/month=1").rglob("*")) == january_files
    )


def test_feature_merge_is_atomic_and_idempotent(spark):
    state = CustomerFeatureState(Store(spark))
    first_batch = cleaning.sales(
        table(spark, "invoice_lines", [make_invoice_line("1", 1, "2021-03-01")])
    )
    new_lines = [
        make_invoice_line("1", 1, "2021-02-01", "A"),
        make_invoice_line("1", 1, "2021-02-01", "1"),
        make_invoice_line("2", 2, "2021-03-11"),
    ]
    second_batch = cleaning.sales(table(spark, "invoice_lines", new_lines))
    state.merge(first_batch, 0)
    with failing_at("customer_totals"):
        state.merge(second_batch, 1)
    assert rows(state.features()) == [(1, 0, 1, 5.0, 1, 1, 5.0, 1.0)]

    state.merge(second_batch, 1)
    state.merge(second_batch, 1)
    assert rows(state.with_changes(state.features(), 1)) == [
        (1, 10, 1, 15.0, 3, 2, 15.0, 3.0, "updated"),
        (2, 0, 1, 5.0, 1, 1, 5.0, 1.0, "inserted"),
    ]


def test_small_batch_avoids_full_scan_and_full_directory_listing(spark, monkeypatch):
    state = CustomerFeatureState(Store(spark))
    sale_df = materialize(
        cleaning.sales(
            table(spark, "invoice_lines", [make_invoice_line("1", 0, "2021-01-01")])
        )
    )
    patterns, original_find = [], filesystem.find
    monkeypatch.setattr(
        filesystem,
        "find",
        lambda *args: patterns.append(args[2]) or original_find(*args),
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2000"}):
        state.merge(
            sale_df.withColumn("customer_id", expr("explode(sequence(0L, 19999L))")), 0
        )
        for batch_id in range(1, 41):
            state.merge(
                sale_df.withColumn("customer_id", lit(batch_id % 30).cast("long")),
                batch_id,
            )
    assert not [pattern for pattern in patterns if "batch-*" in pattern]

    full_df = state.counted.read(before=41)
    pruned_df = state.counted.read(
        before=41, buckets=collect_bucket_ids(sale_df, "customer_id")
    )
    assert (
        count_scanned_rows(full_df) == 40_000
        and 0 < count_scanned_rows(pruned_df) <= 4000
    )
    assert len({Path(file).parent for file in full_df.inputFiles()}) == 6
    spend_counts = rows(state.features().groupBy("frequency", "monetary").count())
    assert spend_counts == [(1, 5.0, 19_970), (1, 10.0, 20), (1, 15.0, 10)]


def test_partially_applied_upload_blocks_next_upload_until_completed(spark):
    store = Store(spark)
    lines = table(spark, "invoice_lines", [make_invoice_line("1", 1, "2021-03-01")])
    with failing_at("customer_totals"):
        updates.apply_upload(store, lines, 1)
    with pytest.raises(TillsightError, match="Upload 1 is unfinished"):
        updates.apply_upload(store, lines, 2)
    updates.apply_upload(store, lines, 1)
    assert rows(updates.apply_upload(store, lines, 2), "frequency", "monetary") == [
        (1, 10.0)
    ]
    assert SalesTable(store).read().count() == 2


def test_scd2_merge_closes_changed_rows_and_skips_replayed_cutoffs(spark):
    history = SegmentHistory(Store(spark))
    april, july = date(2021, 4, 1), date(2021, 7, 1)
    schema = {"customer_id": "bigint", "cutoff": "date", "rfm_segment": "string"}
    april_df = create_small_table(
        spark, [(1, april, "At Risk"), (2, april, "At Risk")], schema
    )
    july_df = create_small_table(
        spark, [(1, july, "At Risk"), (2, july, "Champions")], schema
    )
    for snapshot_df in (april_df, july_df, july_df, april_df):
        history.merge(snapshot_df)
    assert rows(history.read()) == [
        (1, april, None, "At Risk", True),
        (2, april, july, "At Risk", False),
        (2, july, None, "Champions", True),
    ]


def test_ingestion_recovers_from_failure_between_table_writes(spark, tmp_path):
    # The truncated line is synthetic test data.
    valid_line = ("f", 1, "1,A,mug,2,2021-01-01 10:00:00,1.5,7,UK")
    truncated_line = ("f", 2, "1,A")
    harness = StreamHarness(spark, tmp_path, FileIngestion)
    with failing_at("live_quarantine"):
        harness.run(export_lines=[valid_line, valid_line, truncated_line])
    job = harness.run(export_lines=[valid_line, ("f", 3, valid_line[2])])
    assert rows(job.result()) == [("f", 0, 1, 0, 0, 2, Decimal(6))]
    assert rows(job.quarantine.read()) == [(*truncated_line, "structure")]


def test_stream_ingests_csv_files_alongside_parquet_export_lines(spark, tmp_path):
    # The truncated line is synthetic test data.
    valid_line = "1,A,mug,2,2021-01-01 10:00:00,1.5,7,UK"
    harness = StreamHarness(spark, tmp_path, FileIngestion)
    folder = Path(harness.inbox, "export_lines/day 1")
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(f"{HEADER}\n{valid_line}\n1,A\n{valid_line}\n")
    harness.run(export_lines=[("f", 1, valid_line)])
    (folder / "b.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{valid_line}\n".encode())
    )
    job = harness.run()
    assert rows(job.result()) == [
        ("day 1/a.csv", 1, 1, 0, 0, 2, Decimal(6)),
        ("day 1/b.csv.gz", 1, 0, 0, 0, 1, Decimal(3)),
        ("f", 0, 0, 0, 0, 1, Decimal(3)),
    ]
    assert rows(job.quarantine.read()) == [("day 1/a.csv", 3, "1,A", "structure")]


def test_running_totals_recover_from_failure_between_write_and_checkpoint(
    spark, tmp_path
):
    def make_score(score_id, probability):
        return (
            score_id,
            None,
            parse_timestamp("2021-01-01 10:00"),
            "m",
            probability,
            None,
        )

    harness = StreamHarness(spark, tmp_path, BandMonitor)
    harness.run(score_log=[make_score(1, 0.25)])
    with failing_at("band_mix", after_commit=True):
        harness.run(score_log=[make_score(1, 0.25), make_score(2, 0.75)])
    job = harness.run(score_log=[make_score(2, 0.75), make_score(3, None)])
    assert rows(job.result()) == [(date(2021, 1, 1), "m", 1, 1, 0, 1, 0.5)]


def test_only_sales_over_a_week_late_are_routed_to_late_sales(spark, tmp_path):
    on_time = make_invoice_line("1", 1, "2021-01-01", received="2021-01-08")
    late = make_invoice_line("2", 1, "2021-01-01", received="2021-01-08 00:00:01")
    job = StreamHarness(spark, tmp_path, DailyRevenue).run(
        invoice_lines=[on_time, late]
    )
    assert rows(job.late_sales.read(), "invoice_no") == [("2",)]
    assert rows(job.result(), "n_lines", "late_lines") == [(1, 1)]


def test_late_sale_merges_two_active_periods(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ActivePeriods)
    columns = ("customer_id", "n_lines", "is_lapsed")
    job = harness.run(
        invoice_lines=[
            make_invoice_line("1", 1, "2021-01-01"),
            make_invoice_line("2", 1, "2021-02-20"),
        ]
    )
    assert rows(job.result(), *columns) == [(1, 1, False), (1, 1, True)]
    with failing_at("active_spells", after_commit=True):
        harness.run(invoice_lines=[make_invoice_line("3", 1, "2021-01-25")])
    assert rows(harness.run().result(), *columns) == [(1, 3, False)]
    job = harness.run(invoice_lines=[make_invoice_line("4", 2, "2021-03-23")])
    assert rows(job.result(), *columns) == [(1, 3, True), (2, 1, False)]


def test_label_is_emitted_once_outcome_is_known_and_updated_by_late_data(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, RepurchaseLabels)
    columns = ("invoice_date", "total_price", "will_purchase_next_month")
    job = harness.run(
        invoice_lines=[
            make_invoice_line("1", 1, "2021-01-01"),
            make_invoice_line("2", 1, "2021-01-10"),
        ]
    )
    assert rows(job.result()) == []
    job = harness.run(invoice_lines=[make_invoice_line("3", 2, "2021-02-10")])
    assert rows(job.result(), *columns) == [(parse_timestamp("2021-01-10"), 5.0, 0)]
    with failing_at("repurchase_labels"):
        harness.run(
            invoice_lines=[
                make_invoice_line("2", 1, "2021-01-10"),
                make_invoice_line("4", 1, "2021-02-01"),
            ]
        )
    assert rows(harness.run().result(), *columns) == [
        (parse_timestamp("2021-01-10"), 10.0, 1)
    ]


def test_conversions_are_independent_of_stream_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CampaignConversions)
    contact = (1, 7, 1, parse_timestamp("2021-01-01"))
    harness.run(invoice_lines=[make_invoice_line("1", 1, "2021-01-20")])
    assert rows(harness.run(campaign_contacts=[contact]).result()) == [
        (*contact, parse_timestamp("2021-01-20"), 5)
    ]
    job = harness.run(
        campaign_contacts=[contact],
        invoice_lines=[make_invoice_line("2", 1, "2021-01-05")] * 2,
    )
    assert rows(job.result()) == [(*contact, parse_timestamp("2021-01-05"), 10)]


@pytest.mark.parametrize(
    ("job_class", "name"),
    [
        (RepurchaseLabels, "stream_repurchase_labels"),
        (ActivePeriods, "stream_active_spells"),
        (CampaignConversions, "stream_campaign_conversions"),
    ],
)
def test_timelines_match_reference_sql_after_every_batch(
    spark, tmp_path, monkeypatch, job_class, name
):
    """Cover varying lateness, a batch with no valid sales, and gaps at the 31-day boundary."""
    monkeypatch.setattr("tillsight.sources.batches.BATCHES_PER_SNAPSHOT", 3)
    rng, harness, lines, contacts = (
        random.Random(9),
        StreamHarness(spark, tmp_path, job_class),
        [],
        [],
    )

    def generate_events(steps):
        for step in rng.choices(steps, k=12):
            jitter = timedelta(microseconds=rng.choice((0, 0, 1)))
            yield rng.randrange(6), parse_timestamp("2021-01-01") + step * timedelta(
                days=15.5
            ) + jitter

    for steps, quantity in [
        (range(0, 6), 1),
        (range(6, 10), 1),
        (range(9, 13), 1),
        (range(13, 15), 0),
        (range(18, 20), 1),
        (range(2, 19), 1),
    ]:
        new_lines = [
            make_invoice_line("1", customer_id, ts, quantity=quantity)
            for customer_id, ts in generate_events(steps)
        ]
        new_contacts = [
            (n, 1, *event)
            for n, event in enumerate(generate_events(steps), len(contacts))
        ]
        job = harness.run(invoice_lines=new_lines, campaign_contacts=new_contacts)
        lines, contacts = lines + new_lines, contacts + new_contacts
        data_dir = write_tables(
            tmp_path / "all", invoice_lines=lines, campaign_contacts=contacts
        )
        assert_tables_equal(job.result().toArrow(), run_sql(data_dir, name))


def test_centres_move_halfway_per_batch_and_every_version_can_be_loaded(
    spark, tmp_path
):
    initial_centres = np.outer([0.0, 1000.0], np.eye(7)[2])
    model = SegmentModel(Scaler({"monetary": (0.0, 1.0)}), (4, 8), initial_centres)
    harness = StreamHarness(spark, tmp_path, CentreUpdates, model)
    harness.run(invoice_lines=[make_invoice_line("1", 1, "2021-01-01", price="40")])
    with failing_at("centre_versions", after_commit=True):
        harness.run(invoice_lines=[make_invoice_line("2", 2, "2021-01-02", price="80")])
    job = harness.run()
    assert rows(
        job.result(), "version", "cluster_id", "z_monetary", "customers", "inertia"
    ) == [
        (1, 4, 20.0, 1, 400.0),
        (1, 8, 1000.0, 0, 0.0),
        (2, 4, 40.0, 2, 1600.0),
        (2, 8, 1000.0, 0, 0.0),
    ]
    assert [job.model(version).centres[0, 2] for version in (0, 1, 2)] == [
        0.0,
        20.0,
        40.0,
    ]


def test_second_history_replay_into_same_tables_is_rejected(spark, tiny_dir, tmp_path):
    live.stream_band_monitor(spark, tiny_dir, str(tmp_path))
    with pytest.raises(TillsightError, match="already holds deliveries"):
        live.stream_band_monitor(spark, tiny_dir, str(tmp_path))
