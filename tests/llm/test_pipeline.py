"""The stages of the corpus pipeline. The texts and addresses are made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import failing_at, rows
from tillsight.sources.store import Store

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def make_document(doc_id, text, lang="north", source="a"):
    return doc_id, text, lang, source, text and len(text) or None


def with_extra_columns(spark, records):
    docs = with_conflicting_columns(create_df(spark, records, DOCUMENT_SCHEMA))
    return docs.selectExpr("*", "map('server', 'a') AS `http.headers`")


EDGE_CASE_ROWS = [
    make_document(200, None),
    make_document(201, "", None, None),
    make_document(None, generate_text(202, 80), None, None),
    *[make_document(203, generate_text(203, 80))] * 2,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    records = [
        *(make_document(n, generate_text(n, 120)) for n in range(60)),
        *(
            make_document(n, generate_text(n, 120, "south"), "south", "b")
            for n in range(60, 80)
        ),
        make_document(100, generate_text(100, 120, "unseen"), None),
        make_document(
            101,
            generate_text(1, 120).upper().replace("Å", "å").replace("Ø", "ø")
            + " vinter",
        ),
        make_document(
            102, f"{generate_text(102, 300, 'south')} ma@example.com", "south", "b"
        ),
        *EDGE_CASE_ROWS,
    ]
    create_df(spark, records, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    outputs = [
        Store(spark, str(tmp_path / "out")).read(name).collect()
        for name in STAGE_NAMES[:-1]
    ]
    identified, deduplicated, masked, mixed = (
        Counter(r.doc_id for r in output) for output in outputs
    )

    assert Counter(record[0] for record in records) - identified == {
        100: 1,
        200: 1,
        201: 1,
    }
    assert identified - deduplicated == {101: 1, 203: 1}
    assert masked == deduplicated
    (masked_doc,) = set(outputs[2]) - set(outputs[1])
    assert masked_doc.text.endswith(" [EMAIL]") and masked_doc.n_chars == len(
        masked_doc.text
    )
    assert set(outputs[3]) <= set(outputs[2])
    assert (
        mixed[None] == 3
        and mixed[102] in (2, 3)
        and any(mixed[n] == 0 for n in range(60))
    )
    ids = reference_token_ids("byte_bpe_50k.json", [row.text for row in outputs[3]], 0)
    assert sum(piece.length for piece in packed) == sum(map(len, ids))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [1, 203, 203, None]),
        ("near_dedup", [1, 200, 201, 203, None]),
        ("pii", [1, 200, 201, 203, 203, None]),
        ("packing", [1, 200, 201, 203, 203, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name, expected):
    records = [make_document(1, generate_text(1, 100_000)), *EDGE_CASE_ROWS]
    docs = with_extra_columns(spark, records)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "packing":
        result = result.where("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in rows(result, "doc_id")] == expected


def test_mixing_stage_handles_edge_case_rows_and_extra_columns(spark):
    docs = with_extra_columns(spark, EDGE_CASE_ROWS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.dtypes == docs.dtypes
    assert rows(mixed, "doc_id") == [(203,), (None,), (None,)]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_resume_reruns_only_incomplete_and_stale_stages(spark, tmp_path, monkeypatch):
    executed_stages = []

    def make_spy_stage(name):
        def stage(_spark, docs, _sf_dir):
            executed_stages.append(name)
            return docs

        return name, stage

    def run_pipeline(*options):
        executed_stages.clear()
        corpus_pipeline.main(
            ["--data", str(tmp_path), "--out", str(tmp_path / "out"), *options]
        )
        return executed_stages

    def append_document(doc_id):
        docs = create_df(
            spark, [make_document(doc_id, generate_text(doc_id, 5))], DOCUMENT_SCHEMA
        )
        docs.write.mode("append").parquet(str(tmp_path / "documents.parquet"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_spy_stage(name) for name in "abc"]
    )
    append_document(1)
    with failing_at("out/b"):
        run_pipeline()
    assert run_pipeline("--resume") == ["b", "c"]
    assert run_pipeline("--resume") == []
    append_document(2)
    assert run_pipeline("--resume") == ["a", "b", "c"]
    assert rows(Store(spark, tmp_path / "out").read("c"), "doc_id") == [(1,), (2,)]
    assert run_pipeline() == ["a", "b", "c"]
