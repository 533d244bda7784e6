"""Bin packing of documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the packing is computed from a length histogram with
at most ``capacity`` entries, regardless of corpus size. The packing is therefore global and
independent of partitioning. Chunks are then ranked within each length, and the rank determines the
sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from tillsight.llm import arrays, groups
from tillsight.llm.tokens import Encoder
from tillsight.session import get_parallelism
from tillsight.sources.tables import create_small_table

SEQUENCE_CAPACITY = 2048

_PLACEMENT_SCHEMA = dict.fromkeys(
    [
        "length",
        "first_rank",
        "last_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ],
    "long",
)


def chunk_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenise each ``text`` and split those that exceed ``capacity``, shortest chunk first.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Each row is a
    separate document, even with a null or duplicate id. A null or empty text produces one chunk
    containing only the end token. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encoder.encode(batches):
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx))
                - arrays.lengths_to_offsets(chunk_counts)[doc_idx]
            )
            chunk_offsets = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - capacity * (chunk_counts[doc_idx] - 1 - chunk_idx),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(chunk_offsets),
                    "ids": arrays.to_binary_array(token_ids, chunk_offsets),
                }
            )

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both zero-based without gaps.

    Each ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and other columns are preserved. Chunks of equal length are ordered by
    row hash, so the result is deterministic. Duplicate rows are placed separately, and empty input
    returns an empty result.
    """
    length = col("length").cast("long").alias("length")
    row_hash = groups.row_hash(chunks)
    df = chunks.select(length, row_hash.alias("draw"), struct("*").alias("row"))
    df = groups.numbered(df, "number")
    length_if_valid = when(col("length").between(1, capacity), col("length"))
    counts = dict(df.groupBy(length_if_valid).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    placements = create_small_table(
        chunks.sparkSession, _compute_placements(counts, capacity), _PLACEMENT_SCHEMA
    )

    bucket = pmod("draw", lit(get_parallelism(chunks.sparkSession)))
    ranked = groups.running_total(
        df.drop("row"), "rank", lit(1), ["length"], bucket, ["draw"]
    )
    packed = (
        ranked.join(broadcast(placements), "length")
        .where("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "number",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
        .join(df, "number")
    )
    return groups.unpacked(
        packed, "row", sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (the chunk lengths in one sequence) and its repeat count.

    A sequence is filled greedily, longest chunk first. If it has several chunks and unused
    capacity, its shortest chunk is swapped for the two unpacked chunks that best fit the resulting
    space. A pattern is repeated until too few chunks of one of its lengths remain, so the number of
    patterns is bounded by ``capacity`` alone.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    while histogram.any():
        remaining = histogram.copy()
        pattern = _fill_greedily(remaining, capacity)
        shortest = min(pattern)
        free_space = capacity - sum(pattern.elements()) + shortest
        pair = (
            _find_best_fit_pair(remaining, free_space)
            if pattern.total() > 1 and free_space > shortest
            else []
        )
        displaced = Counter([shortest] if sum(pair) > shortest else [])
        if displaced:
            remaining[shortest] += 1
            np.subtract.at(remaining, pair, 1)
            pattern = pattern - displaced + Counter(pair)
            pattern += _fill_greedily(remaining, free_space - sum(pair))
        repeats = min(
            int(histogram[length] - displaced[length]) // count
            for length, count in pattern.items()
        )
        histogram -= repeats * (histogram - remaining)
        yield pattern, repeats


def _fill_greedily(remaining: np.ndarray, free_space: int) -> Counter[int]:
    """Select the longest chunks that fit in ``free_space``, decrementing ``remaining`` in place."""
    selected: Counter[int] = Counter()
    while len(feasible_lengths := np.flatnonzero(remaining[: free_space + 1])):
        length = int(feasible_lengths[-1])
        selected[length] = min(int(remaining[length]), free_space // length)
        remaining[length] -= selected[length]
        free_space -= length * selected[length]
    return selected


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths that best fill ``free_space``, preferring a balanced pair on ties."""
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    feasible_counts = np.searchsorted(lengths, free_space - lengths, side="right")
    shorter_idx = np.minimum(feasible_counts, np.arange(len(lengths))) - 1
    sums = np.where(shorter_idx >= 0, lengths + lengths[shorter_idx], 0)
    if not sums.any():
        return []
    longer_idx = sums.argmax()
    return lengths[[longer_idx, shorter_idx[longer_idx]]].tolist()


def _compute_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and starting position for each packing pattern and length."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(counts, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * repeats
            yield length, first_rank, next_rank[
                length
            ] - 1, per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += repeats
