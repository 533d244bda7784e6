"""Tests for tokenization, the block codec and token shards."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    TEXT_SCHEMA,
    create_df,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tillsight.errors import MissingInputError, TillsightError
from tillsight.llm import patched_blocks, queries, token_store
from tillsight.llm.tokens import TOKEN, Encoder, get_vocabulary_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
FRAGMENTS = [
    *[
        "a",
        "The",
        "é",
        "é",
        "ΟΔΟΣ",
        "İ",
        "中文",
        "🙂",
        "12",
        "3.5",
        "'s",
        "'",
        "n't",
        "-",
    ],
    *[" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " ", "\x85", "\x1f", "\x00"],
    *[".", ",", "!!", "...", "<|", '"'],
]


def encode_texts(encoder, texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [
        part.tolist()
        for _, ids, offsets in encoder.encode([batch])
        for part in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", WORD_VOCABULARY_FILE])
def test_cached_word_encoding_matches_full_text_encoding(spark, vocabulary):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += [None, "", "end  <|endoftext|> again", generate_text(1, 50_000)]
    encoder = Encoder(spark, get_vocabulary_path(vocabulary), end_id=7)
    assert encoder.is_wordwise
    expected = reference_token_ids(vocabulary, texts, 7)
    assert encode_texts(encoder, texts[:2000]) == expected[:2000]
    assert encode_texts(encoder, texts) == expected
    assert encode_texts(encoder, [None, ""]) == [[7], [7]]


def test_unknown_pre_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    texts = ["one, two.\nthree", "four"]
    expected = [[*tokenizer.encode(text).ids, 0] for text in texts]
    assert encode_texts(Encoder(spark, path, end_id=0), texts) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=400),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip(values, percentile):
    data, offsets = patched_blocks.encode(np.array(values, np.uint32), percentile)
    assert patched_blocks.decode(data, offsets[:-1])[: len(values)].tolist() == values


@pytest.mark.parametrize("bits", range(33))
def test_every_bit_width_round_trips(bits):
    values = np.random.default_rng(bits).integers(2**bits, size=640).astype(np.uint32)
    values[::50] = 2**32 - 1
    data, offsets = patched_blocks.encode(values)
    assert (patched_blocks.decode(data, offsets[:-1]) == values).all()


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 32, np.uint32)
    values[5] = 1000 + (300 << 2) + 1
    data, offsets = patched_blocks.encode(values)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert data.tobytes() == header + bytes([0b11100100] * 32) + bytes([5, 44, 1])
    assert offsets.tolist() == [0, 42]


def test_shards_store_all_rows_in_id_order(spark, tmp_path):
    records = [(n * 7 % 60 - 5, generate_text(n, n * 9)) for n in range(60)]
    records += [(70, None), (71, ""), (None, "no id"), (80, "twice"), (80, "twice")]
    records += [(90, generate_text(1, 900_000)), (91, "after a very long text")]
    shard_dir = str(tmp_path / "token shards")
    docs = with_conflicting_columns(create_df(spark, records, TEXT_SCHEMA))
    token_store.write_tokens(
        docs,
        Encoder(spark, get_vocabulary_path(WORD_VOCABULARY_FILE), 2),
        shard_dir,
        1000,
    )

    records.sort(key=lambda record: (record[0] is not None, record[0]))
    expected = reference_token_ids(
        WORD_VOCABULARY_FILE, [text for _, text in records], 2
    )
    stored = token_store.read_tokens(spark, shard_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in records]
    assert [np.frombuffer(row.ids, TOKEN).tolist() for row in stored] == expected
    assert [row.start for row in stored] == [0, *accumulate(map(len, expected[:-1]))]


def test_shard_reader_supports_random_access(spark, tmp_path):
    text = generate_text(3, 700)
    encoder = Encoder(spark, get_vocabulary_path(WORD_VOCABULARY_FILE), 2)
    token_store.write_tokens(
        create_df(spark, [(1, text)], TEXT_SCHEMA), encoder, str(tmp_path)
    )
    (path,) = tmp_path.glob("*.pfor")
    (ids,) = reference_token_ids(WORD_VOCABULARY_FILE, [text], 2)
    shard = token_store.ShardReader(pa.BufferReader(path.read_bytes()))
    for start, end in [(0, 1), (127, 129), (128, 256), (300, len(ids))]:
        assert shard.tokens(start, end).tolist() == ids[start:end]
    with pytest.raises(ValueError, match="not a whole"):
        token_store.ShardReader(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    docs = create_df(spark, [], TEXT_SCHEMA)
    encoder = Encoder(spark, get_vocabulary_path(WORD_VOCABULARY_FILE), 2)
    with pytest.raises(MissingInputError):
        token_store.read_tokens(spark, str(tmp_path))
    assert token_store.write_tokens(docs, encoder, str(tmp_path)).count() == 0
    assert token_store.read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(TillsightError, match="not empty"):
        token_store.write_tokens(docs, encoder, str(tmp_path))


def test_stored_tokens_match_reference_on_sample_corpus(spark, tiny_dir):
    docs = pq.read_table(Path(tiny_dir, "documents.parquet")).sort_by("doc_id")
    ids = reference_token_ids(WORD_VOCABULARY_FILE, docs["text"].to_pylist(), 2)
    checksums = [zlib.crc32(np.array(doc_tokens, TOKEN)) for doc_tokens in ids]
    starts = accumulate(map(len, ids), initial=0)
    expected = list(zip(docs["doc_id"].to_pylist(), starts, map(len, ids), checksums))
    assert rows(queries.stored_tokens(spark, tiny_dir)) == expected
