"""Exact monetary arithmetic, safe division and number formatting for reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_number,
    lit,
    pmod,
    replace,
    try_divide,
    when,
)

from tillsight.functions.columns import as_column

# Amounts are summed as decimals: a floating-point sum depends on row order and could move a
# customer across a quartile edge between runs.
MONEY_TYPE = "decimal(38,3)"

# Magnitudes whose formatted values exceed 15 digits. Mistyped quantities can produce these.
_LARGE_DOUBLE_RANGE = (2.0**43, 2.0**90)


def line_total() -> Column:
    """Return ``quantity * unit_price`` as an exact decimal."""
    return col("quantity").cast("decimal(19,0)") * col("unit_price")


def money_or_zero(amount: Column | str) -> Column:
    """Replace a null amount with a decimal zero."""
    return coalesce(amount, lit(0).cast(MONEY_TYPE))


def is_finite(value: Column) -> Column:
    """Check whether a double is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < math.inf


def finite_or_default(value: Column, default: float | None) -> Column:
    """Return ``value`` if it is finite, otherwise ``default``."""
    return when(is_finite(value), value).otherwise(lit(default))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide using double arithmetic, returning null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if ``denominator`` is 0."""
    return ratio(numerator, denominator) * 100


def _to_exact_decimal(value: Column) -> Column:
    """Convert a double in ``_LARGE_DOUBLE_RANGE`` to an exact decimal.

    A direct cast would keep only 17 significant digits.
    """
    base = 2**32
    remainder = pmod(value, lit(base))
    integer_part = floor(value / base).cast("decimal(19,0)") * base + floor(remainder)
    return integer_part.cast("decimal(28,0)") + (remainder % 1).cast("decimal(9,9)")


def format_number_label(
    value: Column | str, decimals: int, commas: bool = False
) -> Column:
    """Format a number as a string, applying half-even rounding to its exact binary value."""
    value = as_column(value)
    formatted = when(
        F.abs(value).between(*_LARGE_DOUBLE_RANGE),
        format_number(_to_exact_decimal(value), decimals),
    ).otherwise(format_number(value, decimals))
    return formatted if commas else replace(formatted, lit(","), lit(""))


def percent_label(value: Column | str) -> Column:
    """Format a percentage as ``12.3%``."""
    return concat(format_number_label(value, 1), lit("%"))


def money_label(value: Column | str, commas: bool = False) -> Column:
    """Format an amount as ``$1234.50``, or ``$1,234.50`` if ``commas`` is true."""
    return concat(lit("$"), format_number_label(value, 2, commas))
