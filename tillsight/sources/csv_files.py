"""CSV import for raw invoice lines and CSV export for tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    url_decode,
    when,
)

from tillsight.errors import MissingInputError
from tillsight.operators.joins import lookup_join
from tillsight.sources import filesystem
from tillsight.sources.schemas import INVOICE_LINE_SCHEMA, to_ddl
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import input_path, read_input

log = logging.getLogger(__name__)

# Header names that differ from the CamelCase form of the column name.
_HEADER_NAMES = {
    "customer_id": "CustomerID",
    "r_quartile": "R_Quartile",
    "f_quartile": "F_Quartile",
    "m_quartile": "M_Quartile",
    "rfm_score": "RFM_Score",
    "rfm_segment": "RFM_Segment",
    "cluster_id": "Cluster",
    "customers": "Count",
}

# Field values that are read as null.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable, so keep each file small.
ROWS_PER_FILE = 1_000_000

# Files to import. Spark ignores names that start with a dot or an underscore.
_CSV_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_CSV_PATH_PATTERN = r"([^._/][^/]*/)*[^._/][^/]*\.(?i:csv)(\.gz|\.bz2)?"

# Spark's CSV reader and casts accept stray quotes, spaces and partial dates; these patterns do not.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT_PATTERN = r'[^,"]*+'
_RECORD_PATTERN = rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN}),){{{len(INVOICE_LINE_SCHEMA)}}}'
_NEXT_FIELD_PATTERN = rf'\G"?((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?,'
_INTEGER_PATTERN = r"-?[0-9]+(?:\.0)?"
_FIELD_PATTERNS = {
    "quantity": _INTEGER_PATTERN,
    "invoice_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "unit_price": r"-?[0-9]+(?:\.[0-9]{1,3})?",
    "customer_id": _INTEGER_PATTERN,
}


def title_of(column: str) -> str:
    """Return the CSV header name for a column."""
    return _HEADER_NAMES.get(column, column.title().replace("_", ""))


def read_source_lines(
    spark: SparkSession, data_dir: str, keep_resent: bool = False
) -> DataFrame:
    """Read raw lines from the ``export_lines`` table, falling back to CSV files.

    CSV files are found recursively by their case-insensitive ``.csv`` extension and may be
    compressed; other files are skipped with a warning. Resent lines are deduplicated. Callers that
    filter out most lines anyway can set ``keep_resent`` to skip deduplication and its shuffle.
    """
    if filesystem.exists(spark, input_path(data_dir, "export_lines")):
        lines = read_input(spark, data_dir, "export_lines")
        return lines if keep_resent else lines.distinct()
    file_names = list(filesystem.walk(spark, str(data_dir)))
    ignored_files = [
        name for name in file_names if not re.fullmatch(_CSV_PATH_PATTERN, name)
    ]
    if len(ignored_files) == len(file_names):
        raise MissingInputError(
            f"{data_dir} holds neither 'export_lines' nor any CSV file."
        )
    if ignored_files:
        log.warning(
            "These files in %s are not imported: %s", data_dir, ", ".join(ignored_files)
        )
    text = spark.read.text(
        str(data_dir), pathGlobFilter=_CSV_GLOB, recursiveFileLookup=True
    )
    return numbered(extract_text_lines(text, str(data_dir)))


def extract_text_lines(text: DataFrame, folder: str) -> DataFrame:
    """Return lines with their path relative to ``folder``, block offset and a null ``line_no``."""
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    depth = len(re.findall("[^/]+", filesystem.qualify_path(text.sparkSession, folder)))
    return text.select(
        regexp_replace(path, f"^(?:[^/]+/+){{{depth}}}", "").alias("file_name"),
        lit(None).cast("bigint").alias("line_no"),
        regexp_replace("value", "^\ufeff(?=InvoiceNo,)", "").alias("line_text"),
        col("_metadata.file_block_start").alias("block"),
    )


def numbered(lines: DataFrame) -> DataFrame:
    """Assign line numbers to the output of ``extract_text_lines``, preserving existing ones.

    Numbers are derived from per-block row counts to avoid sorting the text. The input is
    materialized once, regardless of how many consumers read the result.
    """
    indexed_lines = materialize(
        lines.withColumn("place", monotonically_increasing_id())
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = materialize(
        indexed_lines.where("line_no IS NULL")
        .groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select("file_name", "block", (last_line_no - col("last_place")).alias("shift"))
    )
    return (
        lookup_join(indexed_lines, offsets, ["file_name", "block"], "left")
        .withColumn("line_no", coalesce("line_no", col("place") + col("shift")))
        .drop("block", "place", "shift")
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _null_if_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_TOKENS), text)


def _split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes; return null if quoting is invalid."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        _matches_pattern(terminated, _RECORD_PATTERN),
        regexp_extract_all(terminated, lit(_NEXT_FIELD_PATTERN), 1),
    )


def _cast_field(name: str, patterns: Mapping[str, str] = _FIELD_PATTERNS) -> Column:
    """Cast a field to its declared type; return null if missing, malformed or out of range."""
    text = col(f"{name}_text")
    if name not in patterns:
        return replace(text, lit('""'), lit('"'))
    normalized = (
        substring_index(text, ".", 1) if INVOICE_LINE_SCHEMA[name] == "bigint" else text
    )
    return when(
        _matches_pattern(text, patterns[name]),
        normalized.try_cast(INVOICE_LINE_SCHEMA[name]),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of raw lines using the invoice schema.

    Adds the invoice columns, ``is_skipped`` for headers and empty lines, and a rejection
    ``reason``: ``structure`` or the name of the first invalid field. Fields are split by regex
    because ``from_csv`` keeps state between rows, so one malformed line can corrupt the next.
    """
    line = col("line_text")
    raw_fields = {
        f"{name}_text": _null_if_missing(get("fields", index))
        for index, name in enumerate(INVOICE_LINE_SCHEMA)
    }
    field_errors = (
        when(col(name).isNull() & col(f"{name}_text").isNotNull(), name)
        for name in _FIELD_PATTERNS
    )
    has_valid_structure = array_size("fields").eqNullSafe(len(INVOICE_LINE_SCHEMA))
    reason = coalesce(when(~has_valid_structure, "structure"), *field_errors)
    is_skipped = (line == "") | line.startswith(title_of("invoice_no") + ",")
    record = struct(
        *INVOICE_LINE_SCHEMA,
        is_skipped.alias("is_skipped"),
        when(~is_skipped, reason).alias("reason"),
    )
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return (
        lines.withColumn("fields", _split_fields(line))
        .withColumns(raw_fields)
        .withColumns({name: _cast_field(name) for name in INVOICE_LINE_SCHEMA})
        .select(*lines.columns, inline(array(record)))
    )


def select_valid_lines(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the raw invoice columns and any ``extra_columns`` for well-formed lines."""
    return parsed.where("NOT is_skipped AND reason IS NULL").select(
        *INVOICE_LINE_SCHEMA, *extra_columns
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed lines with their source position, raw text and rejection reason."""
    return parsed.where("reason IS NOT NULL").select(
        "file_name", "line_no", "line_text", "reason"
    )


def write_table(table: DataFrame, folder: str, compression: str = "none") -> None:
    """Write a table to a new directory of UTF-8 CSV files, each with a header.

    Timestamps include fractional seconds only when they are nonzero.
    """
    timestamps = {
        n: col(n).cast("string")
        for n, dtype in table.dtypes
        if dtype == "timestamp_ntz"
    }
    export_df = table.withColumns(timestamps).toDF(*map(title_of, table.columns))
    writer = export_df.write.options(
        **DIALECT, header=True, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(folder, compression=compression)


def read_table(
    spark: SparkSession, folder: str, layout: Mapping[str, str]
) -> DataFrame:
    """Read an exported CSV table using the schema in ``layout``."""
    csv_schema = to_ddl({title_of(name): dtype for name, dtype in layout.items()})
    reader = spark.read.schema(csv_schema).options(
        **DIALECT, header=True, multiLine=True
    )
    table = reader.csv(folder, mode="FAILFAST", enforceSchema=False)
    return replace_null_tokens(table.toDF(*layout))


def read_exported_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported raw invoice lines, failing on any invalid header or field.

    Validation is the same as for source lines, except that quoted fields may contain line breaks
    and timestamps may have fractional seconds.
    """
    patterns = {
        **_FIELD_PATTERNS,
        "invoice_date": _FIELD_PATTERNS["invoice_date"] + r"(?:\.[0-9]{1,6})?",
    }

    def cast_or_raise(name: str) -> Column:
        text = col(f"{name}_text")
        if name not in patterns:
            return text
        error = raise_error(concat(lit(f"Malformed {name} in {folder}: "), text))
        return coalesce(_cast_field(name, patterns), when(text.isNotNull(), error))

    raw_df = read_table(spark, folder, dict.fromkeys(INVOICE_LINE_SCHEMA, "string"))
    raw_df = raw_df.toDF(*(f"{name}_text" for name in INVOICE_LINE_SCHEMA))
    return raw_df.select(
        *(cast_or_raise(name).alias(name) for name in INVOICE_LINE_SCHEMA)
    )


def replace_null_tokens(table: DataFrame) -> DataFrame:
    """Replace ``NULL_TOKENS`` in string columns with null, as CSV cannot distinguish them."""
    return table.select(expected_round_trip_columns(table))


def expected_round_trip_columns(table: DataFrame) -> list[Column]:
    """Return expressions for each column's expected value after a CSV round trip."""
    return [
        _null_if_missing(col(name)).alias(name) if dtype == "string" else col(name)
        for name, dtype in table.dtypes
    ]
