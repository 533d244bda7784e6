"""Tests for writing and reading deduplicated WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import create_df, generate_text, with_conflicting_columns
from tests.support import rows
from tillsight.llm import queries, warc

PAGE_SCHEMA = {"page_id": "long", "url": "string", "html": "string"}
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, folder, records, **options):
    warc.write_archives(
        with_conflicting_columns(create_df(spark, records, PAGE_SCHEMA)),
        str(folder),
        **options,
    )
    return warc.read_archives(spark, str(folder))


def read_gzip_members(path):
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_deduplication_keeps_lowest_page_id_as_response(spark, tmp_path):
    long_page = generate_text(1, 900_000)
    records = [
        *[(page_id, f"http://a.example/{page_id}", "same") for page_id in (9, 2, None)],
        *[
            (3, None, None),
            (4, "", ""),
            (5, "http://a.example/a b\r\nX: 1", WARC_LIKE_PAYLOAD),
        ],
        *[(6, "http://a.example/6", long_page)] * 2,
    ]
    archived = round_trip(spark, tmp_path, records)
    resolved = warc.resolve_revisits(archived)
    assert rows(resolved, "page_id", "record_type", "refers_to", "payload_bytes") == [
        (2, "response", None, 4),
        (3, "response", None, 0),
        (4, "revisit", 3, 0),
        (5, "response", None, len(WARC_LIKE_PAYLOAD) + 1),
        (6, "response", None, len(long_page.encode())),
        (6, "revisit", 6, len(long_page.encode())),
        (9, "revisit", 2, 4),
        (None, "revisit", 2, 4),
    ]
    assert rows(archived.where("payload IS NOT NULL"), "page_id", "url", "payload") == [
        (2, "http://a.example/2", b"same"),
        (3, "about:blank", b""),
        (5, "http://a.example/a%20b%0D%0AX:%201", WARC_LIKE_PAYLOAD.encode()),
        (6, "http://a.example/6", long_page.encode()),
    ]


def test_small_payloads_skip_deduplication_and_full_archives_roll_over(spark, tmp_path):
    records = [
        (n, f"http://a.example/{n}", "ab" if n % 3 else "abc") for n in range(300)
    ]
    archived = round_trip(
        spark, tmp_path, records, min_revisit_bytes=3, archive_bytes=5000
    )
    resolved = warc.resolve_revisits(archived)
    assert rows(
        resolved.groupBy("payload_bytes", "record_type", "refers_to").count()
    ) == [
        (2, "response", None, 200),
        (3, "response", None, 1),
        (3, "revisit", 0, 99),
    ]
    assert resolved.select("record_id").distinct().count() == 300
    assert max(path.stat().st_size for path in tmp_path.glob("*.warc.gz")) < 6000


def test_revisit_record_references_original_and_omits_payload(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    records = [
        (1, "http://a.example/", "<p>hi</p>"),
        (2, "http://b.example/", "<p>hi</p>"),
    ]
    round_trip(spark, tmp_path, records, captured_at=captured_at)
    by_type = {}
    for record in (
        member
        for path in tmp_path.glob("*.warc.gz")
        for member in read_gzip_members(path)
    ):
        header, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        by_type[fields["WARC-Type"]] = fields, rest[:-4]
    (response, body), (revisit, headers_only) = by_type["response"], by_type["revisit"]
    assert body == headers_only + b"<p>hi</p>"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/"
    assert revisit["WARC-Payload-Digest"] == f"sha1:{digest('<p>hi</p>')}"
    assert (
        revisit["WARC-Date"]
        == by_type["warcinfo"][0]["WARC-Date"]
        == "2024-05-06T07:08:09Z"
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda data: data[:-9], "cut off"),
        (lambda data: data.replace(b"<p>", b"<b>"), "digest"),
    ],
)
def test_corrupt_archive_raises_error(spark, tmp_path, damage, message):
    archived = round_trip(spark, tmp_path, [(1, "http://a.example/", "<p>hello</p>")])
    (path,) = tmp_path.glob("*.warc.gz")
    # Simulate a corrupt archive.
    path.write_bytes(gzip.compress(damage(gzip.decompress(path.read_bytes()))))
    with pytest.raises(PythonException, match=message):
        archived.collect()


def test_ignores_duplicate_files_from_task_retries(spark, tmp_path):
    round_trip(spark, tmp_path, [(1, "http://a.example/", "page")])
    (path,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "archive-000000-repeat.warc.gz").write_bytes(path.read_bytes())
    assert warc.read_archives(spark, str(tmp_path)).count() == 1


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.resolve_revisits(round_trip(spark, tmp_path, [])).count() == 0


def test_archived_pages_match_reference_on_sample_pages(spark, small_dir):
    pages = (
        pq.read_table(Path(small_dir, "pages.parquet")).sort_by("page_id").to_pylist()
    )
    first_id_by_html, expected = {}, []
    for page in pages:
        page_id = page["page_id"]
        html = page["html"] or ""
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(html.encode()), digest(html), *type_and_ref))
    assert rows(queries.archived_pages(spark, small_dir)) == expected
