"""Percentages, means and rounding. Ties always round away from zero."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    format_string,
    lit,
    split,
    try_divide,
    when,
)

INT_MAX = 2**31 - 1

# Significant decimal digits that each binary floating-point type represents reliably.
DOUBLE_DIGITS = 15
FLOAT_DIGITS = 6


def int_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or null if the divisor is zero."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def percent(numerator: Column, denominator: Column, exact: bool = True) -> Column:
    """Return one count as a percentage of another: 2 of 3 is 66.67 if `exact`, otherwise 66.

    Uses integer arithmetic, since doubles would round 23 of 160 down to 14.37.
    """
    if exact:
        return int_divide(numerator * 20000 + denominator, denominator * 2) / 100
    return int_divide(numerator * 100, denominator).cast("double")


def round_significant(value: Column, digits: int, as_type: str = "double") -> Column:
    """Round to `digits` significant digits to remove floating-point representation error."""
    return format_string(f"%.{digits - 1}e", value.cast("double")).try_cast(as_type)


def round_float(value: Column, scale: int, digits: int = DOUBLE_DIGITS) -> Column:
    """Round to `digits` significant digits, then to `scale` decimal places: 2.4999998 gives 3 at float precision."""
    return F.round(round_significant(value, digits), scale)


def rounded_mean(column: str) -> Column:
    """Aggregate an integer column to its exact mean, rounded to the nearest integer."""
    return F.round(try_divide(F.sum(column).cast("decimal(20,0)"), count(column))).cast(
        "bigint"
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def number_array(values: Iterable[float]) -> Column:
    """Build a large array literal from one constant-folded string, avoiding thousands of calls into the JVM."""
    return split(lit(",".join(map(repr, values))), ",").cast("array<double>")
