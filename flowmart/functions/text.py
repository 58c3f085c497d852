"""Strict string parsing and string aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, collect_set, size, sort_array, when

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_UUID = r"\A[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOAT_TYPES = ("float", "double")


def is_decimal(text: Column) -> Column:
    """Return whether `text` is a decimal number, with optional padding, sign, decimal point and exponent."""
    return text.rlike(_DECIMAL)


def is_uuid(text: Column) -> Column:
    """Return whether `text` is a UUID of any version: 8-4-4-4-12 hex digits, case-insensitive."""
    return text.rlike(_UUID)


def parse_number(text: Column, as_type: str) -> Column:
    """Parse `text` as the numeric type `as_type`, returning null if it is malformed or out of range.

    A plain cast is too permissive for validation: it accepts '2f' and 'NaN' as floats and overflows
    '1e50' to infinity.
    """
    if as_type in _INTEGER_TYPES:
        return when(text.rlike(_INTEGER), text.try_cast(as_type))
    if as_type in _FLOAT_TYPES:
        number = text.try_cast(as_type)
        return when(is_decimal(text) & (F.abs(number) < float("inf")), number)
    raise ValueError(f"cannot parse text as {as_type}")


def join_sorted(values: Column, separator: str = ", ") -> Column:
    """Sort a string array by code point and join its elements, returning null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), separator))


def join_distinct(value: Column | str, separator: str = ", ") -> Column:
    """Aggregate distinct non-null values into a sorted, delimited string. Intended for low-cardinality columns."""
    return join_sorted(collect_set(value), separator)
