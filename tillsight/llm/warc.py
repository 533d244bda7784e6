"""Read and write web archives (WARC 1.1), deduplicating payloads with revisit records.

The original capture is selected from headers alone. Only original payloads are sent to the
writer tasks; a revisit record is built from its own header and the header of its original.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm import groups
from tillsight.llm.task_files import (
    create_output_folder,
    commit_manifest,
    creating,
    read_manifest,
    open_stream,
)
from tillsight.session import get_parallelism
from tillsight.sources import filesystem
from tillsight.sources.scratch import materialize

ARCHIVE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_GZIP_LEVEL = 3
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder of archives.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes
    the response record and the rest, including duplicate rows, become revisits. Null ids sort last.
    A null ``html`` is an empty payload, a null ``url`` is ``about:blank``, and spaces and control
    characters in a URL are percent-encoded. Other columns are ignored. Empty input produces no
    archives.

    Records get new ids, digests and lengths, and are dated ``captured_at`` (default: now). Each
    is a separate gzip member. Returns the manifest: ``file``, ``n_records`` and ``n_bytes``.
    """
    output_path = create_output_folder(pages.sparkSession, folder)
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    crawl_id = uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (_build_capture_record(row, date, crawl_id) for row in rows)
        for first_record in records:
            file_name = f"archive-{TaskContext.get().partitionId():06d}-{uuid4().hex[:12]}.warc.gz"
            with creating(f"{output_path}/{file_name}") as stream:
                stream.write(_build_warcinfo_record(file_name, date))
                stats = _write_archive(
                    stream, chain([first_record], records), archive_bytes
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    planned_records = _plan_records(pages, min_revisit_bytes)
    manifest = planned_records.mapInArrow(
        write_partition, "file string, n_records long, n_bytes long"
    )
    return commit_manifest(manifest, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records in a folder committed by ``write_archives``; see ``read_records``."""
    prefix = lit(f"{filesystem.qualify_path(spark, folder)}/")
    manifest = read_manifest(spark, folder)
    return read_records(manifest.select(concat(prefix, "file").alias("path")))


def read_records(files: DataFrame) -> DataFrame:
    """Stream the response and revisit records from the archives listed in the ``path`` column.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``refers_to_record``,
    ``payload_digest`` (base32 SHA-1), ``payload_bytes`` and ``payload`` (the last two are null for
    revisits). Fails if an archive is truncated or a payload does not match its digest.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_stream(path) as stream:
                yield from _to_record_batches(
                    _parse_captures(io.BufferedReader(stream, 1 << 20))
                )

    paths = files.select("path").repartitionByRange(
        get_parallelism(files.sparkSession), "path"
    )
    return paths.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the record headers, with each revisit joined to its original response by digest.

    A revisit gets the original's ``payload_bytes`` and its page id as ``refers_to``. If several
    responses match, the smallest page id is the original; if none match, both columns are null.
    """
    headers = materialize(
        records.select(*(name for name in _RECORD_SCHEMA.names if name != "payload"))
    )
    originals = (
        headers.where(col("record_type") == "response")
        .groupBy("payload_digest")
        .agg(
            F.min("page_id").alias("original"),
            F.min("payload_bytes").alias("full_bytes"),
        )
    )
    joined = groups.salted_join(
        headers, originals, ["payload_digest"], ["record_id"], "left"
    )
    return joined.select(
        "page_id",
        col("full_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original")).alias("refers_to"),
        "url",
        "date",
        "record_id",
        "refers_to_record",
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per record: its ``capture`` and either a ``payload`` or its ``original``."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        length(payload).alias("size"),
        unhex(sha1(payload)).alias("digest"),
    )
    capture = struct(isnull("page_id").alias("ranks_last"), "page_id", "url", "number")
    headers = groups.numbered(hashed_pages.drop("payload"), "number").withColumn(
        "capture", capture
    )
    originals = headers.groupBy("digest").agg(F.min("capture").alias("original"))
    is_revisit = (col("original.number") != col("number")) & (
        col("size") >= min_revisit_bytes
    )
    plan = materialize(
        groups.salted_join(headers, originals, ["digest"], ["number"]).select(
            "digest",
            "size",
            "capture",
            when(is_revisit, col("original")).alias("original"),
        )
    )
    payloads = hashed_pages.select("digest", "payload").dropDuplicates(["digest"])
    responses = plan.where(isnull("original"))
    if min_revisit_bytes:
        # Only payloads below the revisit threshold can have many responses and skew the join.
        responses = groups.salted_join(
            responses, payloads, ["digest"], ["capture.number"]
        )
    else:
        responses = responses.join(payloads.hint("merge"), "digest")
    return responses.unionByName(
        plan.where(isnotnull("original")), allowMissingColumns=True
    )


def _write_archive(
    stream: pa.NativeFile, records: Iterable[bytes], target_bytes: int
) -> dict[str, int]:
    n_records = 0
    for record in records:
        stream.write(record)
        n_records += 1
        if stream.tell() >= target_bytes:
            break
    return {"n_records": n_records, "n_bytes": stream.tell()}


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tillsight\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(row: dict, date: str, crawl_id: UUID) -> bytes:
    def build_record_id(capture: dict) -> str:
        return f"<{uuid5(crawl_id, str(capture['number'])).urn}>"

    def encode_target_uri(capture: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), capture["url"] or _NO_URL
        )

    fields = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": build_record_id(row["capture"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(row["capture"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']).decode()}",
        "Tillsight-Page-ID": row["capture"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if row["original"]:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(row["original"])
        fields["WARC-Refers-To-Target-URI"] = encode_target_uri(row["original"])
        fields["WARC-Refers-To-Date"] = date
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["size"],
    }
    return _serialize_record(
        fields,
        _serialize_header("HTTP/1.1 200 OK", http_fields) + (row["payload"] or b""),
    )


def _serialize_record(fields: dict, block: bytes) -> bytes:
    block_fields = {
        "WARC-Block-Digest": f"sha1:{_sha1_digest(block)}",
        "Content-Length": len(block),
    }
    record = _serialize_header("WARC/1.1", fields | block_fields) + block + b"\r\n\r\n"
    return gzip.compress(record, _GZIP_LEVEL, mtime=0)


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def _sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its content block."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {version[:40]!r}.")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.lower().decode()] = value.strip().decode(errors="replace")
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off.")
        yield fields, block


def _parse_captures(stream: BinaryIO) -> Iterator[dict]:
    for fields, block in _parse_records(stream):
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        digest_match = re.fullmatch(
            "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
        )
        page_id = fields.get("tillsight-page-id")
        capture = {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "page_id": int(page_id) if page_id else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_digest": digest_match and digest_match[1],
        }
        if capture["record_type"] == "response":
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if is_http else block
            digest = _sha1_digest(payload)
            if digest_match and digest_match[1] != digest:
                raise ValueError(
                    f"Record {capture['record_id']} does not match its digest."
                )
            capture.update(
                payload=payload, payload_bytes=len(payload), payload_digest=digest
            )
        yield capture


def _to_record_batches(captures: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    header_bytes = 1024
    buffer, buffered_bytes = [], 0
    for capture in captures:
        buffer.append(capture)
        buffered_bytes += header_bytes + capture.get("payload_bytes", 0)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
