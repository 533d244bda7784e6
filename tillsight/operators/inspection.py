"""DataFrame profiling, previews and checksums."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, count, inline, lit, struct

from tillsight.sources import filesystem


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count and the table's shape, in one scan."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            (count("*") - count(name)).alias("n_nulls"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def preview(df: DataFrame, sort_col: str, n_rows: int = 5) -> DataFrame:
    """Return the first rows by ``sort_col``, breaking ties on the other columns for determinism."""
    sort_keys = [sort_col, *(column for column in df.columns if column != sort_col)]
    return df.orderBy(*map(asc_nulls_last, sort_keys)).limit(n_rows)


def fingerprint(
    df: DataFrame,
    write_fn: Callable[[DataFrame], Any] | None = None,
    checksum_cols: Sequence[Column] = (),
) -> Row:
    """Return a row with ``n_rows`` and a ``checksum`` of all values, independent of row order.

    If given, ``write_fn`` is called and the metrics are observed during the write, saving a scan.
    It must consume all rows in one action without shuffling them, since a task retried upstream
    of a shuffle would double-count its rows. ``checksum_cols`` replace the DataFrame's columns in
    the checksum without changing what is written.
    """
    checksum = F.sum(F.hash(*(checksum_cols or df.columns)).cast("decimal(18,0)"))
    metrics = count("*").alias("n_rows"), checksum.alias("checksum")
    if write_fn is None:
        return df.agg(*metrics).first()
    observation = Observation()
    write_fn(df.observe(observation, *metrics))
    return Row(**observation.get)


def signature(df: DataFrame, write_fn: Callable[[DataFrame], Any] | None = None) -> str:
    """Format the ``fingerprint`` as a string to store with results derived from ``df``."""
    return "{} rows, checksum {}".format(*fingerprint(df, write_fn))


def _list_input_files(df: DataFrame) -> list[str]:
    return [filesystem.escape_glob(unquote(uri)) for uri in df.inputFiles()]


def count_rows_in_files(df: DataFrame) -> int:
    """Count the unfiltered rows in the input Parquet files without decoding any columns."""
    paths = _list_input_files(df)
    return df.sparkSession.read.parquet(*paths).count() if paths else 0


def files_signature(df: DataFrame) -> str:
    """Return a signature of input file paths, sizes and modification times; no file is opened."""
    files = df.sparkSession.read.format("binaryFile").load(_list_input_files(df))
    return signature(files.drop("content"))
