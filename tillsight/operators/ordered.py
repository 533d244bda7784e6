"""Window calculations that stay parallel on heavily skewed groups.

``Window.partitionBy`` sorts a whole group in one task, which does not scale to a trade account with
a third of all purchases or to a global customer ranking. This module range-partitions oversized
groups into consecutive slices. The window runs per slice, and a small table with one row per
slice propagates sums and lag/lead values across slice boundaries. Sampling only determines the
boundaries; results are exact regardless of where they fall.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillsight.functions.columns import as_column
from tillsight.functions.draws import SEED
from tillsight.session import (
    estimate_shuffle_partitions,
    repartition_if_large,
    task_rows,
)

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class WindowMeasure(ABC):
    """A window function over an ordered group that can be computed per slice and then merged."""

    def __init__(self, value: Column | str) -> None:
        self.value = as_column(value)

    @abstractmethod
    def within(self, value: str, window: WindowSpec) -> Column:
        """Compute the measure over the rows of one slice."""

    @abstractmethod
    def summary(self, value: str, sort_key: Column) -> Column:
        """Aggregate a slice into a single summary value."""

    def across(self, summary_col: str, window: WindowSpec) -> Column:
        """Compute the cross-slice value from the slice summaries of a group."""
        return self.within(summary_col, window)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge the partial results; ``across_slices`` is null for groups that were not split."""
        return coalesce(within_slice, across_slices)


class Previous(WindowMeasure):
    """The nearest non-null value among preceding rows."""

    def within(self, value: str, window: WindowSpec) -> Column:
        return expr(f"lag(`{value}`) IGNORE NULLS").over(window)

    def summary(self, value: str, sort_key: Column) -> Column:
        return max_by(value, when(F.col(value).isNotNull(), sort_key))


class Following(WindowMeasure):
    """The nearest non-null value among following rows."""

    def within(self, value: str, window: WindowSpec) -> Column:
        return expr(f"lead(`{value}`) IGNORE NULLS").over(window)

    def summary(self, value: str, sort_key: Column) -> Column:
        return min_by(value, when(F.col(value).isNotNull(), sort_key))


class GroupTotal(WindowMeasure):
    """The sum of a non-null value over the whole group."""

    def within(self, value: str, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(value).over(unbounded_window)

    def summary(self, value: str, sort_key: Column) -> Column:
        return F.sum(value)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return coalesce(across_slices, within_slice)


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null value through the current row; summing 1 gives its rank."""

    def within(self, value: str, window: WindowSpec) -> Column:
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, value: str, sort_key: Column) -> Column:
        return F.sum(value)

    def across(self, summary_col: str, window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return coalesce(within_slice + across_slices, within_slice)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order`` ascending.

    Key and order columns must be non-null, and rows that tie on both must be interchangeable. With
    no keys, the table is one group. ``df`` is scanned more than once, so it should be materialized.
    """
    sort_key = _sort_key([*keys, *order])
    row_count = df.count()
    bounds = _sample_range_boundaries(df, keys, sort_key, row_count)
    inputs = df.withColumns({name: measure.value for name, measure in measures.items()})
    if bounds is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        inputs = repartition_if_large(inputs, row_count, *keys)
        return inputs.withColumns(
            {name: m.within(name, window) for name, m in measures.items()}
        )

    inputs = inputs.withColumn(
        "_slice", when(bounds.group_is_cut, bounds.passed(sort_key)).otherwise(0)
    )
    slice_key = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_df = (
        inputs.where(bounds.group_is_cut)
        .groupBy(*slice_key)
        .agg(*(m.summary(name, sort_key).alias(name) for name, m in measures.items()))
        .select(
            *slice_key,
            *(m.across(n, group_window).alias(f"_{n}") for n, m in measures.items()),
        )
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*order)
    # Safe to broadcast: at most two rows per boundary, so at most 4 * SLICES_PER_TASK per task.
    return (
        repartition_if_large(inputs, row_count, *slice_key)
        .withColumns(
            {name: m.within(name, slice_window) for name, m in measures.items()}
        )
        .join(broadcast(cross_slice_df), slice_key, "left")
        .withColumns(
            {n: m.combine(F.col(n), F.col(f"_{n}")) for n, m in measures.items()}
        )
        .select(*df.columns, *measures)
    )


def _sort_key(columns: Sequence[Column | str]) -> Column:
    return struct(
        *(as_column(col).alias(f"part_{index}") for index, col in enumerate(columns))
    )


@dataclass(frozen=True, eq=False)
class _RangeBoundaries:
    """The ``count`` sorted range boundaries, with a predicate matching the groups they split."""

    positions: Column
    count: int
    group_is_cut: Column

    def passed(self, sort_key: Column) -> Column:
        """Count the boundaries at or before ``sort_key`` using binary search."""

        def advance(offset: Column, stride: Column) -> Column:
            can_advance = get(self.positions, offset + stride - 1) <= sort_key
            return when(can_advance, offset + stride).otherwise(offset)

        strides = [2**power for power in reversed(range(self.count.bit_length()))]
        return aggregate(lit(strides), lit(0), advance)


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column, row_count: int | None = None
) -> _RangeBoundaries | None:
    """Choose range boundaries from a sample, or return None if every group fits in one task.

    As in range partitioning, the sample size and boundary count are bounded by the number of tasks.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    if row_count <= task_rows(spark):
        return None
    max_slices = SLICES_PER_TASK * estimate_shuffle_partitions(spark, row_count)
    rows_per_slice = max(
        task_rows(spark) // (2 * SLICES_PER_TASK), row_count // max_slices, 1
    )
    step = min(SAMPLES_PER_SLICE, rows_per_slice)
    group_hash = xxhash64(lit(SEED), *keys)
    sample = df.select(*keys, sort_key.alias("position")).sample(
        step / rows_per_slice, SEED
    )
    group_window = Window.partitionBy(*keys).orderBy("position")
    bounds = (
        sample.withColumn("rank", row_number().over(group_window))
        .where(F.col("rank") % step == 0)
        .select(
            to_json("position", _JSON_OPTIONS).alias("json"), group_hash.alias("group")
        )
        .take(2 * max_slices)
    )
    if not bounds:
        return None
    bounds_json = lit(f"[{','.join(row.json for row in bounds)}]")
    positions = from_json(
        bounds_json, ArrayType(sample.schema["position"].dataType), _JSON_OPTIONS
    )
    return _RangeBoundaries(
        sort_array(positions),
        len(bounds),
        group_hash.isin({row.group for row in bounds}),
    )
