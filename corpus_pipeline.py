"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, and empty input produces empty output.
The vocabulary is loaded from the directory set in TOKENIZER_DIR.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from tillsight.llm import (
    groups,
    language,
    mixing,
    near_duplicates,
    packing,
    personal_data,
)
from tillsight.llm.queries import SOURCE_WEIGHTS, load_packing_encoder, read_table
from tillsight.operators.inspection import files_signature
from tillsight.session import build_session
from tillsight.sources import scratch
from tillsight.sources.store import Store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    The models are trained on rows with a ``lang`` label; prediction uses only the text.
    """
    return language.filter_identified(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (five-word shingle similarity >= 0.8).

    Exact duplicate rows are also deduplicated. Texts without words never match and are kept.
    """
    return near_duplicates.drop_duplicates(
        docs, near_duplicates.find_duplicate_groups(docs)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``; rows without PII are unchanged."""
    masked = personal_data.redact("text", personal_data.find_spans("text"))
    masked_df = docs.select(struct("*").alias("row"), masked.alias("masked"))
    is_changed = col("masked") != col("row.text")
    n_chars = when(is_changed, length("masked")).otherwise(col("row.n_chars"))
    return groups.unpacked(masked_df, "row", text=col("masked"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match source weights that cycle through 1, 2, 3.

    The output has roughly the same word count as ``docs``. Each document appears at most three
    times, and copies keep their id. Texts without words are dropped, and a null source is treated
    as a separate source.
    """
    entries = mixing.measure_documents(docs, mixing.count_words("text"))
    targets = mixing.compute_source_targets(
        entries, mixing.assign_cyclic_weights(entries, SOURCE_WEIGHTS)
    )
    return mixing.select_mixed_documents(docs, mixing.mix(entries, targets))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids``, ``sequence_id`` and ``offset`` of each document chunk.

    Duplicate rows are packed once per occurrence, and null text is treated as an empty string.
    """
    chunks = packing.chunk_documents(docs, load_packing_encoder(spark))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    Each output records a signature of its input files. With ``resume``, a stage already completed
    in ``out_dir`` is skipped if its inputs are unchanged, so an interrupted run can continue.
    Code and vocabulary changes are not detected; rerun without ``resume`` after changing either.
    """
    store = Store(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        input_signature = files_signature(docs)
        if not resume or store.note(name) != input_signature:
            with scratch.step(spark):
                store.write(name, stage(spark, docs, sf_dir), input_signature)
        docs = store.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", default=".", help="folder that holds documents.parquet"
    )
    parser.add_argument("--out", required=True, help="folder of the stages' results")
    parser.add_argument(
        "--resume", action="store_true", help="keep stages that are up to date"
    )
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data, args.out, args.resume)


if __name__ == "__main__":
    main()
