"""Licence detection using only built-in functions: TF-IDF template matching, then inheritance.

A *notice* is the full text of a licence file, or any comment block, paragraph or single line
that contains a legal keyword. Its terms are unigrams and bigrams, weighted by ``1 + ln(count)``
and by their IDF across the templates; out-of-vocabulary terms get the highest IDF and so lower
the cosine similarity. Notices are deduplicated before scoring. A file without a direct match
inherits from the nearest ancestor directory that has a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    length,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillsight.llm import groups
from tillsight.llm.licence_templates import TEMPLATES
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import create_small_table

MIN_COSINE = 0.5
UNRECOGNISED = "NOASSERTION"

# A pattern of lower-case keywords, at least one of which occurs in every template.
LEGAL_KEYWORDS_PATTERN = "licen[cs]e|copyright|rights reserved|public domain"

_LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w.-]*?|\.(lesser|lib))?(\.(txt|md|rst))?"
    r"(?<!\.(c|cc|cpp|go|h|java|js|json|py|rb|rs|sh|ts))$"
)
_COMMENT_LINE_PATTERN = r"[ \t]*+(?:#|//|--|;|%|\*)[^\n]*+"
_PASSAGE_PATTERN = (
    r"(?m)^[ \t]*+/\*(?:[^*]++|\*(?!/))*+"
    r"|^[ \t]*+<!--(?:[^-]++|-(?!->))*+"
    rf"|^{_COMMENT_LINE_PATTERN}(?:\n{_COMMENT_LINE_PATTERN})*+"
    r"|[^\n]++"
)
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r]*+\n"
# Copyright years and holders vary between files and do not help identify the licence.
_COPYRIGHT_HOLDER_PATTERN = r"copyright[ \t]*+(?:\(c\)|©|[0-9]{4})[^\n]*?(?=all rights|licen[cs]ed|released|\n|$)"


def scan(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
    keyword_pattern: str = LEGAL_KEYWORDS_PATTERN,
) -> DataFrame:
    """Detect the licence for each row of ``doc_id``, ``repository``, ``path`` and ``text``.

    Returns the first three columns plus ``licence``, ``score`` (cosine similarity), ``origin``
    (``notice``, ``licence_file``, ``inherited`` or ``none``) and ``licence_path``, the file the
    match came from.

    Among a file's matches, or a directory's licence files, the longest template takes precedence,
    then the highest score, then the name that sorts last. An unmatched licence file, including a
    null or empty one, is ``NOASSERTION`` and overrides licences in parent directories. Rows with
    a null path are excluded from inheritance; null repositories are treated as one repository.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    is_licence_file = coalesce(col("path").rlike(_LICENCE_FILE_PATTERN), lit(False))
    parsed_files = files.select(
        "doc_id",
        "repository",
        "path",
        is_licence_file.alias("is_licence_file"),
        _extract_notices(col("text"), is_licence_file, keyword_pattern).alias(
            "notices"
        ),
    )
    parsed_files = groups.numbered(parsed_files, "file")
    notices = parsed_files.select("file", explode("notices").alias("text"))
    notices = notices.withColumn("notice", unhex(sha1(col("text").cast("binary"))))
    matches = match_templates(notices.select("notice", "text").distinct(), templates)
    matches = matches.where(col("score") >= min_cosine)
    direct_matches = (
        groups.salted_join(notices.drop("text"), matches, ["notice"], ["file"])
        .groupBy("file")
        .agg(F.max(struct("template_length", "score", "licence")).alias("match"))
    )
    unrecognised = struct(
        lit(0).alias("template_length"),
        lit(0.0).alias("score"),
        lit(UNRECOGNISED).alias("licence"),
    )
    file_match = coalesce("match", when(col("is_licence_file"), unrecognised))
    scored_files = materialize(
        parsed_files.drop("notices")
        .join(direct_matches, "file", "left")
        .withColumn("match", file_match.withField("path", col("path")))
        .withColumn("directory", _directory())
    )
    origin = (
        when(col("is_licence_file"), "licence_file")
        .when(isnotnull("match"), "notice")
        .when(isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    resolved_match = coalesce("match", "inherited")
    return groups.salted_join(
        scored_files,
        _resolve_inherited_licences(scored_files),
        ["directory"],
        ["file"],
        "left",
    ).select(
        "doc_id",
        "repository",
        "path",
        resolved_match["licence"].alias("licence"),
        resolved_match["score"].alias("score"),
        origin.alias("origin"),
        resolved_match["path"].alias("licence_path"),
    )


def match_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the best template's ``licence``, ``template_length`` and ``score`` per ``notice``.

    Notices that share no term with any template are dropped. The templates come from an
    in-memory list on the driver and are broadcast.
    """
    schema = {"template": "int", "licence": "string", "text": "string"}
    rows = ((template_id, *template) for template_id, template in enumerate(templates))
    templates_df = create_small_table(notices.sparkSession, rows, schema)
    templates_df = templates_df.withColumn("template_length", length("text"))

    def idf(doc_freq: Column) -> Column:
        return 1 + log((1 + len(templates)) / (1 + doc_freq))

    weight = col("frequency") * idf(count("*").over(Window.partitionBy("term")))
    template_norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    postings = materialize(
        _term_frequencies(templates_df, "template", "licence", "template_length")
        .withColumn("weight", weight)
        .withColumn("unit_weight", col("weight") / template_norm)
        .drop("frequency", "weight")
    )
    doc_freqs = postings.groupBy("term").agg(count("*").alias("holders"))
    tfidf = materialize(
        _term_frequencies(notices, "notice")
        .join(broadcast(doc_freqs), "term", "left")
        .withColumn("weight", col("frequency") * idf(coalesce("holders", lit(0))))
        .select("notice", "term", "weight")
    )
    notice_norms = tfidf.groupBy("notice").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    score = F.round(col("product") / col("length"), 9).alias("score")
    return (
        tfidf.join(broadcast(postings), "term")
        .groupBy("notice", "template", "licence", "template_length")
        .agg(F.sum(col("weight") * col("unit_weight")).alias("product"))
        .join(notice_norms, "notice")
        .groupBy("notice")
        .agg(F.max(struct(score, "template_length", "licence")).alias("best"))
        .select("notice", "best.*")
    )


def _extract_notices(
    text: Column, is_licence_file: Column, keyword_pattern: str
) -> Column:
    """Extract a text's distinct notices, normalised to lower-case, single-spaced words."""

    def has_keyword(passage: Column) -> Column:
        return passage.rlike(keyword_pattern)

    def normalise(passage: Column) -> Column:
        without_holders = regexp_replace(passage, _COPYRIGHT_HOLDER_PATTERN, " ")
        return trim(regexp_replace(without_holders, r"[^\p{L}\p{N}]++", " "))

    lowered = lower(text)
    blocks_and_lines = regexp_extract_all(lowered, lit(_PASSAGE_PATTERN), 0)
    passages = F.filter(
        concat(blocks_and_lines, split(lowered, _PARAGRAPH_BREAK_PATTERN)), has_keyword
    )
    notices = concat(
        when(has_keyword(lowered), passages).otherwise(array()),
        when(is_licence_file & isnotnull(text), array(lowered)).otherwise(array()),
    )
    return array_distinct(transform(notices, normalise))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each unigram and bigram ``term`` per text."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]++"), 0)
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with("words", next_words, lambda a, b: concat(a, lit(" "), b))
    return (
        texts.select(*keys, words.alias("words"))
        .select(*keys, explode(concat("words", array_compact(bigrams))).alias("term"))
        .groupBy(*keys, xxhash64("term").alias("term"))
        .agg((1 + log(count("*"))).alias("frequency"))
    )


def _directory() -> Column:
    """Return an array of a file's repository and directory names, or null for a null path."""
    folders = regexp_extract_all("path", lit(r"(?<![^/])(?!\./)([^/]++)/"))
    return concat(array(col("repository").cast("string")), folders)


def _resolve_inherited_licences(scored_files: DataFrame) -> DataFrame:
    """Return the match of the nearest licence file in each ``directory`` or its ancestors."""
    licensed_dirs = (
        scored_files.where("is_licence_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max("match").alias("match"))
    )
    ancestors = (
        scored_files.select("directory")
        .where(isnotnull("directory"))
        .distinct()
        .withColumn("depth", explode(sequence(lit(1), size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, col("depth")))
    )
    return (
        groups.salted_join(ancestors, licensed_dirs, ["ancestor"], ["directory"])
        .groupBy("directory")
        .agg(max_by("match", "depth").alias("inherited"))
    )
