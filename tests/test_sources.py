"""Tests for input validation, CSV I/O, the versioned store and scratch storage."""

import csv
import gzip
import random
from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward_shop import HEADER
from tests.support import parse_timestamp, make_invoice_line, rows, table, write_tables
from tillsight.errors import MissingInputError, TillsightError
from tillsight.plans import ingestion, stages
from tillsight.session import run_concurrently
from tillsight.sources import csv_files, filesystem, scratch
from tillsight.sources.batches import AppendTable, KeyedTable
from tillsight.sources.store import Store
from tillsight.sources.tables import read_input, create_small_table

# Characters used to generate edge-case strings for the CSV tests.
SPECIAL_CHARACTERS = [
    "a",
    " ",
    '"',
    ",",
    "\\",
    "\r",
    "\n",
    "\0",
    "#",
    "\ufeff",
    "\t",
    "é",
    "\u2028",
    "😀",
]


def generate_edge_case_texts(count):
    rng = random.Random(2)
    return [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def test_missing_input_error_names_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="invoice_lines"):
        read_input(spark, str(tmp_path), "invoice_lines")
    with pytest.raises(MissingInputError, match="export_lines"):
        ingestion.ingest_invoice_files(spark, str(tmp_path))
    lines = table(spark, "invoice_lines", [make_invoice_line("1", 1, "2021-01-01")])
    lines.drop("country").write.parquet(f"{tmp_path}/invoice_lines.parquet")
    with pytest.raises(MissingInputError, match="country"):
        ingestion.build_customer_features(spark, str(tmp_path))


def test_csv_import_quarantines_malformed_lines_with_line_numbers(
    spark, tmp_path, either_size
):
    # The malformed lines are synthetic test data.
    valid_line = '7,"A,1","say ""hi""",2.0,2021-03-28 01:30:00,0.001,17850.0,N/A'
    lines = [
        HEADER,
        *[valid_line] * 60,
        "7,A,cut off",
        "",
        HEADER,
        valid_line.replace("2.0,", "2.5,"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("\ufeff" + "\r\n".join(lines), newline="")
    (tmp_path / "in/b.csv").write_text(
        f"{HEADER}\n{valid_line.replace('03-28', '02-30')}\n"
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        raw = ingestion.ingest_invoice_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    expected_row = (
        "7",
        "A,1",
        'say "hi"',
        2,
        parse_timestamp("2021-03-28 01:30"),
        Decimal("0.001"),
        17850,
        None,
    )
    store = Store(spark, f"{tmp_path}/out")
    assert rows(raw) == [expected_row] * 60
    assert rows(store.read("quarantine"), "file_name", "line_no", "reason") == [
        ("a.csv", 62, "structure"),
        ("a.csv", 65, "quantity"),
        ("b.csv", 2, "invoice_date"),
    ]
    profile = rows(store.read("raw_profile"), "column_name", "n_rows", "n_nulls")
    assert ("country", 60, 60) in profile


def test_csv_parser_preserves_text_and_parses_lines_independently(spark):
    texts = [*generate_edge_case_texts(1500), '"' * 20_000, "x" * 200_000]

    def quote_field(text):
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    records = [
        (
            "f",
            line_no,
            f"{quote_field(text)},A,mug,1,2021-01-01 00:00:00,1,1,{quote_field(text)}",
        )
        for line_no, text in enumerate(texts)
    ]
    parsed = csv_files.parse_lines(table(spark, "export_lines", records))
    valid_lines = csv_files.select_valid_lines(parsed, "line_no")
    assert rows(valid_lines, "line_no", "invoice_no", "country") == [
        (line_no, text, text) for line_no, text in enumerate(texts)
    ]


def test_exported_text_round_trips_through_spark_and_python_csv_reader(spark, tmp_path):
    texts = generate_edge_case_texts(1500)
    lines = [
        make_invoice_line(
            "1", customer_id, "2021-03-28 01:30:00.000001", description=text
        )
        for customer_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "in", invoice_lines=lines)
    ingestion.export_sales_csv(spark, data_dir, f"{tmp_path}/out")
    exported = ingestion.export_sales_csv(spark, data_dir, f"{tmp_path}/out")
    assert rows(exported, "customer_id", "description") == list(enumerate(texts))

    csv_rows = []
    for path in Path(Store(spark, f"{tmp_path}/out").location("sales_csv")).glob(
        "*.csv"
    ):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            csv_rows += [(int(row["CustomerID"]), row["Description"]) for row in reader]
        expected_header = f"{HEADER},Year,Month,Day,DayOfWeek,Hour,TotalPrice,IsReturn"
        assert reader.fieldnames == expected_header.split(",")
    assert sorted(csv_rows) == list(enumerate(texts))


def test_every_input_file_is_read_or_logged_as_skipped(spark, tmp_path, caplog):
    content = f"{HEADER}\n7,A,mug,2,2021-03-28 01:30:00,1,1,UK\n".encode()
    (tmp_path / "sub 1+1").mkdir()
    for name in ("a.csv", "b.CSV", "sub 1+1/a.csv", "notes.txt", "_hidden.csv"):
        (tmp_path / name).write_bytes(content)
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(content))
    lines = csv_files.read_source_lines(spark, str(tmp_path))
    names = ("a.csv", "b.CSV", "c.csv.gz", "sub 1+1/a.csv")
    assert rows(lines, "file_name", "line_no") == [
        (name, n) for name in names for n in (1, 2)
    ]
    assert "notes.txt" in caplog.text and "_hidden.csv" in caplog.text


def test_imported_lines_round_trip_through_export(spark, tiny_dir):
    store, reimport_store = Store(spark), Store(spark)
    raw = ingestion.ingest_invoice_files(spark, tiny_dir, store.root)
    stages.export(store)
    reimported = ingestion.ingest_invoice_files(
        spark, store.location("csv/raw_lines"), reimport_store.root
    )
    assert rows(reimported) == rows(raw) and reimport_store.read("quarantine").isEmpty()


def test_raw_csv_reimport_preserves_line_breaks_and_fractional_values(spark, tmp_path):
    lines = [
        make_invoice_line(
            text,
            -n,
            "2021-03-28 01:30:00.12",
            text,
            0,
            "-0.001",
            description=text,
            country=text,
        )
        for n, text in enumerate([*generate_edge_case_texts(1000), "InvoiceNo"])
    ]
    lines.append((*[None] * 8, parse_timestamp("2021-01-01")))
    imported = ingestion.reimport_raw_csv(
        spark, write_tables(tmp_path, invoice_lines=lines)
    )
    assert rows(imported) == rows(
        table(spark, "invoice_lines", lines).drop("received_at")
    )


def test_reading_export_fails_on_malformed_field(spark, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "part.csv").write_text(
        f"{HEADER}\n7,A,mug, 2,2021-03-28 01:30:00,1,1,UK\n"
    )
    with pytest.raises(Exception, match="Malformed quantity"):
        csv_files.read_exported_lines(spark, str(tmp_path)).collect()


def test_truncated_export_is_not_committed(spark, monkeypatch):
    store, write = Store(spark), csv_files.write_table
    stages.export_table(store, "numbers", spark.range(2))
    monkeypatch.setattr(
        csv_files, "write_table", lambda df, folder: write(df.limit(4), folder)
    )
    with pytest.raises(TillsightError, match="do not hold what was exported"):
        stages.export_table(store, "numbers", spark.range(5))
    assert store.versions("numbers") == {"numbers": "v000001"}


@pytest.mark.parametrize(
    "job", [ingestion.export_sales_csv, ingestion.reimport_raw_csv]
)
def test_job_fails_when_exported_value_is_corrupted(spark, tmp_path, monkeypatch, job):
    data_dir = write_tables(
        tmp_path, invoice_lines=[make_invoice_line("1", 1, "2021-01-01")]
    )
    store, write = Store(spark), csv_files.write_table
    job(spark, data_dir, store.root)
    versions_before = store.versions("*"), store.versions("csv/*")

    def write_corrupted(df, folder):
        # Simulate data corruption during the write.
        write(df.replace("mug", "jug"), folder)

    monkeypatch.setattr(csv_files, "write_table", write_corrupted)
    with pytest.raises(TillsightError, match="do not hold what was exported"):
        job(spark, data_dir, store.root)
    assert (store.versions("*"), store.versions("csv/*")) == versions_before


def test_unparseable_raw_export_is_not_committed(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, invoice_lines=[make_invoice_line("1", 1, "2021-01-01")]
    )
    store, write = Store(spark), csv_files.write_table

    def write_corrupted(df, folder):
        # Inject a malformed quantity.
        write(df.withColumn("quantity", df.description), folder)

    monkeypatch.setattr(csv_files, "write_table", write_corrupted)
    with pytest.raises(Exception, match="Malformed quantity"):
        ingestion.reimport_raw_csv(spark, data_dir, store.root)
    assert not store.has("csv/raw_lines") and not store.has("raw_lines")


def test_failed_write_keeps_previous_table_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("numbers", spark.range(2))
    with pytest.raises(RuntimeError), store.replacing("numbers") as folder:
        spark.range(5).write.parquet(folder)
        raise RuntimeError("stopped")
    assert rows(store.read("numbers")) == [(0,), (1,)]

    store.write("numbers", store.read("numbers").where("id > 0"))
    assert rows(store.read("numbers")) == [(1,)]


def test_write_all_commits_nothing_if_one_table_fails(spark):
    store = Store(spark)
    store.write("sound", spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made up for the test')) AS id"
    )
    with pytest.raises(Exception, match="made up for the test"):
        store.write_all({"sound": spark.range(3), "faulty": failing_df})
    assert rows(store.read("sound")) == [(0,)] and not store.has("faulty")


def test_replayed_batch_overwrites_previous_attempt(spark):
    log = AppendTable(Store(spark), "log", {"id": "bigint"})
    assert rows(log.read()) == []
    for batch_id, id_range in ((0, (0, 2)), (1, (2, 3)), (1, (2, 4))):
        log.add(spark.range(*id_range), batch_id)
    assert rows(log.read()) == [(0,), (1,), (2,), (3,)]
    assert rows(log.read(before=1)) == [(0,), (1,)]


def test_append_table_handles_non_contiguous_batch_ids(spark):
    log = AppendTable(Store(spark), "log", {"id": "bigint"})
    for batch_id in (0, 98, 99, 100, 738_000):
        log.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert log.batches() == [0, 98, 99, 100, 738_000]
    assert [log.last_before(n) for n in (0, 1, 98, 100, 5000)] == [None, 0, 0, 99, 100]
    assert rows(log.read(before=101)) == [(0,), (98,), (99,), (100,)]
    assert rows(log.read_batch(99)) == [(99,)] and rows(log.read_batch(-1)) == []


def test_batches_are_compacted_into_tiered_snapshots(spark, monkeypatch):
    monkeypatch.setattr("tillsight.sources.batches.BATCHES_PER_SNAPSHOT", 3)
    log = AppendTable(Store(spark), "log", {"id": "bigint"}, bucket_by="id")
    folder_counts = []
    for batch_id in range(0, 26, 2):
        log.add(spark.range(batch_id, batch_id + 2), batch_id)
        folder_counts.append(
            len({Path(file).parent for file in log.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3, 4, 3]
    assert rows(log.read()) == [(number,) for number in range(26)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, monkeypatch):
    monkeypatch.setattr("tillsight.sources.batches.BATCHES_PER_SNAPSHOT", 3)
    schema = {"key": "int", "value": "int"}
    store, rng = Store(spark), random.Random(8)
    keyed_table = KeyedTable(store, "keyed", schema, ["key"])
    states = [{}]
    for batch_id in range(9):
        *upsert_keys, deleted_key = rng.sample(range(6), 3)
        upserts = dict.fromkeys(upsert_keys, batch_id)
        for _ in range(1 + (batch_id % 3 == 0)):
            existing = keyed_table.read(before=batch_id).where(
                f"key IN ({upsert_keys[0]}, {deleted_key})"
            )
            keyed_table.revise(
                existing, create_small_table(spark, upserts.items(), schema), batch_id
            )
        states.append(
            {k: v for k, v in {**states[-1], **upserts}.items() if k != deleted_key}
        )
        assert rows(keyed_table.read()) == sorted(states[-1].items())
    assert rows(keyed_table.read(before=5)) == sorted(states[5].items())
    assert len(store.versions("keyed/snapshot-*")) == 2


def test_revise_writes_only_changed_rows(spark):
    schema = {"key": "int", "value": "int"}
    keyed_table = KeyedTable(Store(spark), "keyed", schema, ["key"])
    keyed_table.upsert(
        create_small_table(spark, [(1, None), (2, None), (3, 3)], schema), 0
    )
    keyed_table.revise(
        keyed_table.read(),
        create_small_table(spark, [(1, None), (2, 2), (3, 3)], schema),
        1,
    )
    assert rows(keyed_table.changed_by(1)) == [(2, 2)]


def test_step_cleans_up_only_its_own_temp_tables(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.step(spark):
        (path,) = run_concurrently(spark, lambda: scratch.new_temp_path(spark, "table"))
        outer_df.write.parquet(path)
    assert not filesystem.exists(spark, path)
    assert outer_df.count() == 2


class FakeSession:
    """Minimal stub of a cluster SparkSession for testing checkpoint folder lookup."""

    master = "yarn"

    def __init__(self, conf):
        self.conf = conf
        self.sparkContext = self

    def getCheckpointDir(self):
        return None


def test_cluster_session_requires_checkpoint_folder():
    assert (
        scratch.get_checkpoint_folder(
            FakeSession({scratch.CHECKPOINT_DIR_KEY: "hdfs:///c/"})
        )
        == "hdfs:///c"
    )
    with pytest.raises(TillsightError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_folder(FakeSession({}))
