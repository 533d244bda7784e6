"""Tests for source mixing: targets, the golden-ratio schedule and block assignment."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import rows
from tillsight.llm import mixing

DOCUMENT_SCHEMA = {"doc_id": "long", "source": "string", "text": "string"}
TARGET_SCHEMA = {"source": "string", "source_size": "long", "target": "double"}
RECORDS = [
    *((n, "big", "w " * (1 + n % 19)) for n in range(95)),
    *((100 + n, "mid", "w\t" * 20) for n in range(20)),
    (200, "tiny", "a b c"),
    *[(300, None, "w\n" * 60)] * 2,
    (None, None, "w " * 28),
    (400, "void", None),
    (401, "void", " "),
]


def build_mix(spark, records, num_partitions=3):
    docs = with_conflicting_columns(
        create_df(spark, records, DOCUMENT_SCHEMA, num_partitions)
    )
    entries = mixing.measure_documents(docs, mixing.count_words("text"))
    targets = mixing.compute_source_targets(
        entries, mixing.assign_cyclic_weights(entries, (1, 2, 3))
    )
    return docs, entries, targets, mixing.mix(entries, targets, block_size=16)


def test_sources_fill_fixed_size_blocks_up_to_capped_targets(spark, either_size):
    _, entries, targets, spans = build_mix(spark, RECORDS)
    # Split 1,500 words by weights 1, 2, 3, 1, 2. Capping "tiny", "void" and null leaves 1,050.
    assert rows(targets) == [
        ("big", 950, 350.0),
        ("mid", 400, 700.0),
        ("tiny", 2, 6.0),
        ("void", 0, 0.0),
        (None, 148, 444.0),
    ]
    spans_by_slot = defaultdict(list)
    for span in spans.orderBy("offset").collect():
        assert span.offset == sum(
            previous.length for previous in spans_by_slot[span.slot]
        )
        assert 0 <= span.start < span.start + span.length <= span.size
        spans_by_slot[span.slot].append(span)
    blocks = [
        (*{s.source for s in slot_spans}, sum(s.length for s in slot_spans))
        for slot_spans in spans_by_slot.values()
    ]
    assert Counter(blocks) == {
        **{("big", 16): 21, ("big", 14): 1, ("mid", 16): 43, ("mid", 12): 1},
        **{("tiny", 6): 1, (None, 16): 27, (None, 12): 1},
    }
    usage = mixing.compute_usage(entries, targets, spans).collect()
    assert len(usage) == len(RECORDS)
    for row in usage:
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_mix_is_independent_of_row_order_and_partitioning(spark):
    first_df = build_mix(spark, RECORDS)[3]
    second_df = build_mix(spark, RECORDS[::-1], 5)[3]
    assert rows(first_df.drop("entry", "row_key")) == rows(
        second_df.drop("entry", "row_key")
    )


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = {"a": 5000, "b": 2990, "c": 10, None: 2000}
    targets = create_df(
        spark, [(name, 0, float(n)) for name, n in block_counts.items()], TARGET_SCHEMA
    )
    seen = Counter()
    for prefix_length, (_, source, block) in enumerate(
        rows(mixing.schedule_blocks(targets, 1)), start=1
    ):
        assert block == seen[source]
        seen[source] += 1
        assert all(
            abs(seen[name] - prefix_length * n / 10_000) < 5
            for name, n in block_counts.items()
        )
    assert seen == block_counts


def test_long_document_spans_multiple_slots(spark):
    _, entries, targets, spans = build_mix(spark, [(1, "a", "w " * 200_000)])
    assert spans.select("slot").distinct().count() == 12_500
    assert rows(mixing.compute_usage(entries, targets, spans), "taken") == [(200_000,)]


def test_sources_without_weight_get_no_allocation(spark):
    entries = mixing.measure_documents(
        create_df(spark, RECORDS, DOCUMENT_SCHEMA), length("text")
    )
    weights = create_df(
        spark, [("mid", 1.0), ("big", None)], {"source": "string", "weight": "double"}
    )
    targets = mixing.compute_source_targets(entries, weights, share=0.25)
    total_chars = sum(len(text or "") for _, _, text in RECORDS)
    assert rows(targets.where("target > 0"), "source", "target") == [
        ("mid", total_chars / 4)
    ]


def test_mix_samples_whole_documents(spark):
    docs, _, _, spans = build_mix(spark, RECORDS)
    mixed_rows = mixing.select_mixed_documents(docs, spans).collect()
    assert set(mixed_rows) <= set(docs.collect())
    doc_counts = Counter(row.doc_id for row in mixed_rows)
    assert (doc_counts[200], doc_counts[300], doc_counts[None], doc_counts[400]) == (
        3,
        6,
        3,
        0,
    )
    word_count = sum(len(row.text.split()) for row in mixed_rows if row.source == "big")
    assert word_count == pytest.approx(350, abs=10)


def test_rows_differing_only_in_null_position_remain_distinct(spark):
    records = [(1, "a", "w w", 7, None), (1, "a", "w w", None, 7)]
    docs = create_df(
        spark, records, {**DOCUMENT_SCHEMA, "views": "long", "likes": "long"}
    )
    entries = mixing.measure_documents(docs, mixing.count_words("text"))
    targets = mixing.compute_source_targets(
        entries, mixing.assign_cyclic_weights(entries, (1,))
    )
    assert rows(
        mixing.select_mixed_documents(docs, mixing.mix(entries, targets))
    ) == rows(docs)


def test_empty_input_returns_empty_mix(spark):
    docs, entries, targets, spans = build_mix(spark, [])
    assert mixing.compute_usage(entries, targets, spans).count() == 0
    assert mixing.select_mixed_documents(docs, spans).count() == 0
