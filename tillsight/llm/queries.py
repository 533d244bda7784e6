"""Queries over a data directory's ``documents``, ``files``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillsight.errors import MissingInputError
from tillsight.llm import (
    language,
    licences,
    max_score,
    mixing,
    multi_index,
    near_duplicates,
    packing,
    personal_data,
    token_store,
    warc,
)
from tillsight.llm.tokens import Encoder, get_vocabulary_path
from tillsight.sources import filesystem, scratch
from tillsight.sources.tables import input_path

SOURCE_WEIGHTS = (1, 2, 3)
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of an input table in ``data_dir``."""
    path = input_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"Input table '{name}' was not found at {path}.")
    return spark.read.parquet(path)


def read_sql_statement(name: str) -> str:
    """Read the DuckDB reference query in ``sql/<name>.sql``, which is not designed to scale."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def load_packing_encoder(spark: SparkSession) -> Encoder:
    """Load the byte-level BPE encoder for sequence packing, with 0 as the end-of-document id."""
    return Encoder(spark, get_vocabulary_path("byte_bpe_50k.json"), end_id=0)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 cosine neighbours of every 50th embedding using the multi-index."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = multi_index.build(vectors)
    n_candidates = multi_index.estimate_candidates_for_recall(index, k=5)
    return multi_index.find_neighbours(
        index, vectors.where("vec_id % 50 = 0"), 5, n_candidates
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads and read back each page's metadata."""
    folder = out_dir or scratch.new_temp_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    resolved = warc.resolve_revisits(warc.read_archives(spark, folder))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.chunk_documents(docs, load_packing_encoder(spark))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def file_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each ``files`` row's licence from its own notice or the nearest licence file."""
    return licences.scan(read_table(spark, data_dir, "files"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", bucket.eqNullSafe(2).alias("held_out")
    )
    prediction = language.fit(docs.where("NOT held_out")).identify(spark, "text")
    return docs.withColumn("verdict", prediction).select(
        "doc_id",
        "held_out",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.bits",
        "verdict.rejected",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used per document in a data mix with cyclic source weights 1, 2 and 3."""
    doc_sizes = mixing.measure_documents(
        read_table(spark, data_dir, "documents"), mixing.count_words("text")
    )
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.compute_usage(doc_sizes, targets, mixing.mix(doc_sizes, targets))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest for the four base kinds."""

    def format_spans(spans_col: str) -> Column:
        labels = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", personal_data.find_spans("text").alias("found"))
        .withColumn("base", F.filter("found", lambda span: span.kind.isin(*BASE_KINDS)))
        .select(
            "doc_id",
            *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
            sha2(format_spans("base"), 256).alias("base_sha256"),
            format_spans("found").alias("spans"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a shingle similarity of at least 0.85."""
    components = near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), 0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products of every 50th embedding, with vectors quantized to 1/64."""
    vectors = max_score.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return max_score.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards and read back each document's metadata and checksum."""
    folder = out_dir or scratch.new_temp_path(spark, "tokens")
    encoder = Encoder(spark, get_vocabulary_path("word_bpe_49k.json"), end_id=2)
    token_store.write_tokens(read_table(spark, data_dir, "documents"), encoder, folder)
    stored_docs = token_store.read_tokens(spark, folder)
    return stored_docs.withColumn("ids_crc32", crc32("ids")).drop("ids")
