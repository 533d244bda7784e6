"""Tests for document chunking and best-two-fit sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    TEXT_SCHEMA,
    create_df,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tillsight.llm import packing, queries
from tillsight.llm.tokens import TOKEN

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"


def pack_lengths(lengths, capacity):
    patterns = packing.best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    sequences = []

    def fill_greedily(sequence):
        for length in sorted(remaining, reverse=True):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)

    while remaining:
        fill_greedily(sequence := [])
        free_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= free_capacity
        ]
        if len(sequence) > 1 and pairs:
            remaining.append(sequence.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
            fill_greedily(sequence)
        sequences.append(sorted(sequence))
    return sequences


def collect_sequence_lengths(packed_rows, capacity):
    lengths_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert sorted(lengths_by_sequence) == list(range(len(lengths_by_sequence)))
    assert all(sum(lengths) <= capacity for lengths in lengths_by_sequence.values())
    return [
        sorted(lengths_by_sequence[sequence_id])
        for sequence_id in sorted(lengths_by_sequence)
    ]


def test_swapping_smallest_chunk_for_pair_beats_greedy_packing():
    assert pack_lengths([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@pytest.mark.parametrize("seed", range(30))
def test_histogram_packing_matches_per_chunk_reference(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + seed % 7, rng.choice([12, 20, 40])) for _ in range(120)]
    assert pack_lengths(lengths, 40) == reference_packing(lengths, 40)


def test_packing_skewed_lengths_and_duplicates_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    records = [
        (n % 900, 7 if n % 3 else rng.randint(1, 50), "old") for n in range(3000)
    ]
    schema = {"doc_id": "long", "length": "int", "offset": "string"}
    packed_df = packing.pack(
        with_conflicting_columns(create_df(spark, records, schema)), 50
    )
    assert collect_sequence_lengths(packed_df.collect(), 50) == pack_lengths(
        [r[1] for r in records], 50
    )
    assert rows(packed_df.select("rank", "draw", "row").distinct()) == [("extra",) * 3]
    repacked_df = packing.pack(
        with_conflicting_columns(create_df(spark, records[::-1], schema, 5)), 50
    )
    assert rows(repacked_df) == rows(packed_df)


def test_splits_only_long_documents_and_preserves_all_token_ids(spark):
    texts = [None, "", " a" * 15, " a" * 16, " a" * 31, generate_text(1, 5000)]
    docs = with_conflicting_columns(
        create_df(spark, [*enumerate(texts), (None, "no id")], TEXT_SCHEMA)
    )
    packed_df = packing.pack(
        packing.chunk_documents(docs, queries.load_packing_encoder(spark), 16), 16
    )
    chunks = packed_df.orderBy("piece").collect()
    for doc_id, ids in zip(
        [*range(len(texts)), None],
        reference_token_ids(BYTE_VOCABULARY_FILE, [*texts, "no id"], 0),
    ):
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        lengths = [(len(ids) - 1) % 16 + 1] + [16] * ((len(ids) - 1) // 16)
        expected = zip(range(len(lengths)), accumulate(lengths, initial=0), lengths)
        assert [
            (chunk.piece, chunk.start, chunk.length) for chunk in doc_chunks
        ] == list(expected)
        assert (
            np.frombuffer(b"".join(chunk.ids for chunk in doc_chunks), TOKEN).tolist()
            == ids
        )
    ids_by_sequence = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )


def test_empty_input_returns_no_sequences(spark):
    chunks = packing.chunk_documents(
        create_df(spark, [], TEXT_SCHEMA), queries.load_packing_encoder(spark)
    )
    assert packing.assemble_sequences(packing.pack(chunks)).count() == 0


def test_rejects_chunks_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            create_df(spark, [(5,), (11,), (0,), (None,)], {"length": "int"}), 10
        )


def test_sample_corpus_packing_is_near_optimal(spark, small_dir):
    docs = pq.read_table(Path(small_dir, "documents.parquet")).to_pydict()
    ids_by_doc = dict(
        zip(docs["doc_id"], reference_token_ids(BYTE_VOCABULARY_FILE, docs["text"], 0))
    )
    packed_rows = queries.packed_pieces(spark, small_dir).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in packed_rows) == total_tokens
    assert (
        len(collect_sequence_lengths(packed_rows, 2048))
        <= math.ceil(total_tokens / 2048) + 1
    )
    for row in packed_rows:
        chunk_ids = ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(chunk_ids, TOKEN))
