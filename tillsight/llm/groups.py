"""Skew-resistant joins and running totals that split each key across multiple tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    to_json,
    when,
    xxhash64,
)

from tillsight.session import get_parallelism
from tillsight.sources.scratch import materialize


def numbered(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID to distinguish duplicate rows, and materialize to keep it stable."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, converting types that Spark cannot hash (map and variant) to JSON.

    Spark's hash skips nulls, so null positions are hashed too: ``(1, null)`` and ``(null, 1)``
    would otherwise collide.
    """
    columns = (
        (F.col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    )
    values = [
        to_json(col) if re.search("map<|variant", dtype) else col
        for col, dtype in columns
    ]
    null_markers = (
        when(isnull(value), f"null {index}") for index, value in enumerate(values)
    )
    return xxhash64(*values, *null_markers)


def unpacked(df: DataFrame, struct_col: str, **extra_cols: Column) -> DataFrame:
    """Select the fields of ``struct_col`` plus ``extra_cols``, which override same-named fields."""
    fields = {
        name.lower(): F.col(struct_col)[name].alias(name)
        for name in df.schema[struct_col].dataType.names
    }
    return df.select(
        *(fields | {name: extra_cols[name].alias(name) for name in extra_cols}).values()
    )


def running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    range_bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the cumulative sum of ``value`` per ``keys`` group, excluding the current row.

    Rows are ordered by ``range_bucket`` and then by ``order_by``. Each bucket is sorted separately
    and offset by the total of the preceding buckets. Keys and buckets must be non-null, and ``df``
    should be materialized, as it is scanned twice.
    """
    bucketed = df.withColumns({"_stretch": range_bucket, output_col: value})
    partition_cols = [*keys, "_stretch"]

    def sum_preceding(
        window_keys: Sequence[str], window_order: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*window_keys).orderBy(*window_order)
        return F.sum(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(output_col)

    bucket_offsets = (
        bucketed.groupBy(*partition_cols)
        .agg(F.sum(output_col).alias(output_col))
        .select(*partition_cols, sum_preceding(keys, ["_stretch"]).alias("_carried"))
    )
    return (
        bucketed.join(bucket_offsets, partition_cols)
        .withColumn(
            output_col, F.col("_carried") + sum_preceding(partition_cols, order_by)
        )
        .drop("_stretch", "_carried")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, when both are too large to broadcast.

    Each join key is salted with a hash of ``salt_cols`` to spread it across tasks. Lookup rows are
    replicated only for the salts that occur with their key. ``df`` is scanned twice.
    """
    salt = pmod(xxhash64(*salt_cols), lit(get_parallelism(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")
