"""Date and time expressions for shop-local timestamps.

These timestamps have no time zone. Several built-ins (``timestampdiff``, ``date_trunc``,
``date_format``) convert through the session time zone and shift around DST transitions. The
expressions in this module avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    extract,
    lit,
    month,
    nullifzero,
    trunc,
    weekday,
    year,
)

from tillsight.functions.columns import as_column

# English day and month names, as submitted by the scoring form.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def shop_time(moment: datetime | None) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(moment and moment.isoformat(" ")).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval literal of ``num_days`` 24-hour days."""
    return lit(timedelta(days=num_days))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods between two timestamps, e.g. 30 for 30 days and 23 hours."""
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("long")


def interval_since_epoch(timestamp: Column | str) -> Column:
    """Convert a timestamp to an interval since the Unix epoch so it can be negated or divided."""
    return as_column(timestamp) - shop_time(datetime(1970, 1, 1))


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: Column | str, period: str = "month") -> Column:
    """Truncate a timestamp to the first day of its ``month``, ``quarter`` or ``year``."""
    return trunc(to_calendar_date(timestamp), period)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def weekend_flag(day_of_week: Column) -> Column:
    """Return 1 for Saturday or Sunday and 0 for weekdays, where Monday is day 0."""
    return (day_of_week >= 5).cast("int")


def calendar_predictors(timestamp: Column | str) -> dict[str, Column]:
    """Build the day-of-week, month and weekend features for a purchase timestamp."""
    day_of_week = weekday(timestamp)
    return {
        "day_of_week": day_of_week,
        "month": month(timestamp),
        "is_weekend": weekend_flag(day_of_week),
    }


def _position_in(names: tuple[str, ...], name: Column | str) -> Column:
    return nullifzero(array_position(lit(list(names)), as_column(name))).cast("int")


def day_number(name: Column | str) -> Column:
    """Map a day name to 0 (``Monday``) through 6 (``Sunday``), or null if no exact match."""
    return _position_in(DAY_NAMES, name) - 1


def month_number(name: Column | str) -> Column:
    """Map a month name to 1 (``January``) through 12 (``December``), or null if no exact match."""
    return _position_in(MONTH_NAMES, name)
