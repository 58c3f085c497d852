"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    inline,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
)


def whole_text(text: Column | str) -> Column:
    """Normalize operator input by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def digest(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def record(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def quoted_columns(df: DataFrame) -> list[str]:
    """Return the column names of `df`, quoted so that dots and backticks are treated literally."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting existing columns of the same names.

    The struct is evaluated once per row: Spark does not copy a generator into later filters and projections.
    """
    flattened = inline(array(struct_col))
    return df.select(*quoted_columns(df.drop(*df.select(flattened).columns)), flattened)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is used inside a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array. `combine` must be associative with identity 0.

    Each pass doubles the stride, so n values take O(n log n) steps. Appending to an
    array one value at a time would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, index: combine(x, coalesce(get(acc, index - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )
