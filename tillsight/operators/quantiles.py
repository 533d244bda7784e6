"""Exact quantiles for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    lit,
    percentile,
    posexplode,
    when,
)

from tillsight.operators.ordered import RunningSum, GroupTotal, with_window_measures
from tillsight.session import task_rows
from tillsight.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles of non-null ``columns`` for each ``by`` group.

    Returns ``by``, ``row_count`` and, under each column's name, an array with one quantile per
    probability. The built-in ``percentile`` holds all distinct values of a group in one task, so it
    is only used for tables that fit in one. ``df`` is scanned twice, so it should be materialized.
    """
    if df.count() > task_rows(df.sparkSession):
        return quantiles_by_rank(df, columns, probabilities, by)
    quantiles = (
        percentile(column, list(probabilities)).alias(column) for column in columns
    )
    return (
        df.groupBy(*by)
        .agg(count("*").alias("row_count"), *quantiles)
        .where("row_count > 0")
    )


def quantiles_by_rank(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``exact_quantiles`` for a large table in a single scan.

    Distinct values are ranked in parallel, and those at the target ranks are interpolated.
    """
    histogram = (
        df.select(*by, *(col(column).cast("double") for column in columns))
        .unpivot(list(by), list(columns), "metric", "value")
        .groupBy(*by, "metric", "value")
        .agg(count("*").alias("copies"))
    )
    ranked = with_window_measures(
        materialize(histogram),
        [*by, "metric"],
        ["value"],
        through=RunningSum("copies"),
        row_count=GroupTotal("copies"),
    )
    rank, running_count, low, high = map(col, ("rank", "through", "low", "high"))
    interpolated = (ceil(rank) - rank) * low + (rank - floor(rank)) * high
    quantiles = (
        ranked.select("*", posexplode(lit(list(probabilities))).alias("place", "share"))
        .withColumn("rank", col("share") * (col("row_count") - 1))
        .where(
            (running_count > floor(rank))
            & (running_count - col("copies") <= ceil(rank))
        )
        .groupBy(*by, "row_count", "metric", "place", "rank")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn("quantile", when(low == high, low).otherwise(interpolated))
    )

    def build_array(column: str):
        quantile = when(col("metric") == column, col("quantile"))
        indices = range(len(probabilities))
        return array(
            *(F.max(when(col("place") == index, quantile)) for index in indices)
        )

    return quantiles.groupBy(*by, "row_count").agg(
        *(build_array(c).alias(c) for c in columns)
    )
