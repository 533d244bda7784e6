"""Feature encoding and validation for scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.functions.columns import all_not_null
from tillsight.functions.dates import day_number, month_number, weekend_flag
from tillsight.functions.numbers import finite_or_default
from tillsight.sources.schemas import PREDICTORS


def with_predictors(requests: DataFrame) -> DataFrame:
    """Add the numeric calendar predictors and ``is_valid`` to a batch or streaming DataFrame.

    Numeric inputs are not range-checked. A request is invalid if a numeric input is null or
    non-finite, or if its day or month is not a full English name.
    """
    day_of_week = day_number("day_name")
    encoded = {
        "prev_total_price": finite_or_default(col("prev_total_price"), None),
        "day_of_week": day_of_week,
        "month": month_number("month_name"),
        "is_weekend": weekend_flag(day_of_week),
    }
    return requests.withColumns(encoded).withColumn(
        "is_valid", all_not_null(PREDICTORS)
    )


def encode(requests: DataFrame) -> DataFrame:
    """Return one row of predictors per request, deduplicating retries, which are identical rows."""
    return (
        with_predictors(requests)
        .select("request_id", *PREDICTORS, "is_valid")
        .distinct()
    )
