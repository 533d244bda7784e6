"""Storage of a training corpus as one stream of token ids in compressed, seekable shard files.

Each shard contains consecutive documents. File layout (all little-endian):

    blocks         token ids in patched frame-of-reference blocks (see ``patched_blocks``)
    block index    int64 byte offset of each block, followed by the end offset of the last
    documents      per document: doc_id int64, n_tokens int64, has_id uint8
    footer         number of blocks int64, number of documents int64, ``TOKPFOR1``

The folder's manifest lists each shard with its global token offset.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillsight.llm import arrays, groups, patched_blocks
from tillsight.llm.patched_blocks import BLOCK_SIZE, BIT_WIDTH_PERCENTILE
from tillsight.llm.task_files import (
    create_output_folder,
    commit_manifest,
    creating,
    read_manifest,
    open_file,
)
from tillsight.llm.tokens import TOKEN, Encoder
from tillsight.session import get_parallelism
from tillsight.sources import filesystem
from tillsight.sources.scratch import materialize

SHARD_TOKENS = 1 << 27

_MAGIC = b"TOKPFOR1"
_FOOTER_FORMAT = "<qq8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_TOKENS_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    shard_tokens: int = SHARD_TOKENS,
    percentile: float = BIT_WIDTH_PERCENTILE,
) -> DataFrame:
    """Tokenize ``text`` and write the token ids to a new folder in ascending ``doc_id`` order.

    Returns the manifest: ``file``, ``n_documents``, ``n_tokens``, ``n_bytes`` and ``start``. A
    shard rolls over at a document boundary soon after reaching ``shard_tokens``. Every row is a
    document: null ids sort first, and duplicate ids are ordered by text hash. Null or empty text
    encodes to just the end-of-document id. Empty input writes no shards. Other columns are ignored.
    """
    folder_uri = create_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = encoder.encode(batches)
        for shard_index, first_batch in enumerate(encoded):
            file_name = (
                f"shard-{partition_id:06d}-{shard_index:05d}-{uuid4().hex[:8]}.pfor"
            )
            with creating(f"{folder_uri}/{file_name}") as stream:
                stats = _write_shard(
                    stream, chain([first_batch], encoded), shard_tokens, percentile
                )
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "file": file_name, **stats}]
            )

    shards = materialize(
        docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(
            get_parallelism(docs.sparkSession), "doc_id", xxhash64("text")
        )
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .mapInArrow(
            write_partition,
            "task long, file string, n_documents long, n_tokens long, n_bytes long",
        )
    )
    manifest = groups.running_total(
        shards, "start", col("n_tokens"), [], col("task"), ["file"]
    )
    return commit_manifest(manifest.drop("task"), folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed folder's documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset; ``ids`` holds little-endian uint32 token ids.
    """
    folder_uri = filesystem.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{entry['file']}") as file:
                yield from _read_document_batches(ShardReader(file), entry["start"])

    shards = read_manifest(spark, folder).repartitionByRange(
        get_parallelism(spark), "file"
    )
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(file.size() - footer_bytes, 0)
        footer = file.read_at(footer_bytes, footer_offset)
        if not footer.endswith(_MAGIC):
            raise ValueError("The file is not a whole token shard.")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_bytes = 8 * (n_blocks + 1)
        metadata_bytes = index_bytes + n_documents * _DOCUMENT_DTYPE.itemsize
        metadata = file.read_at(metadata_bytes, footer_offset - metadata_bytes)
        self._file = file
        self._block_bounds = np.frombuffer(metadata[:index_bytes], "<i8")
        self.documents = np.frombuffer(metadata[index_bytes:], _DOCUMENT_DTYPE)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, end)``, reading only the blocks needed."""
        offsets = self._block_bounds[start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1]
        data = self._file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
        ids = patched_blocks.decode(
            np.frombuffer(data, np.uint8), offsets[:-1] - offsets[0]
        )
        return ids[start % BLOCK_SIZE :][: end - start]


def _write_shard(
    stream: pa.NativeFile,
    encoded: Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
    shard_tokens: int,
    percentile: float,
) -> dict[str, int]:
    """Write batches from ``encoded`` until the shard is full; only its indexes stay in memory."""
    block_offsets, doc_entries, n_tokens = [], [], 0

    def write_blocks(ids: np.ndarray) -> None:
        data, offsets = patched_blocks.encode(ids, percentile)
        block_offsets.append(stream.tell() + offsets[:-1])
        stream.write(data)

    buffer = np.empty(0, TOKEN)
    for batch, ids, offsets in encoded:
        entries = np.zeros(len(batch), _DOCUMENT_DTYPE)
        entries["doc_id"] = batch["doc_id"].fill_null(0)
        entries["has_id"] = batch["doc_id"].is_valid()
        entries["n_tokens"] = np.diff(offsets)
        doc_entries.append(entries)
        buffer = np.concatenate([buffer, ids])
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE])
        write_blocks(full_blocks)
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            break
    write_blocks(buffer)
    block_index = np.concatenate([*block_offsets, [stream.tell()]]).astype("<i8")
    doc_table = np.concatenate(doc_entries)
    stream.write(block_index.tobytes() + doc_table.tobytes())
    stream.write(
        struct.pack(_FOOTER_FORMAT, len(block_index) - 1, len(doc_table), _MAGIC)
    )
    return {
        "n_documents": len(doc_table),
        "n_tokens": n_tokens,
        "n_bytes": stream.tell(),
    }


def _read_document_batches(
    shard: ShardReader, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    offsets = arrays.lengths_to_offsets(shard.documents["n_tokens"])
    for start, end in pairwise(arrays.run_offsets(offsets[1:] // _TOKENS_PER_READ)):
        entries = shard.documents[start:end]
        ids = shard.tokens(offsets[start], offsets[end])
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": shard_offset + offsets[start:end],
                "n_tokens": entries["n_tokens"].copy(),
                "ids": arrays.to_binary_array(
                    ids, offsets[start : end + 1] - offsets[start]
                ),
            }
        )
