"""Column name normalization, type inference, casting and profiling for wide tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from flowmart.functions.numbers import null_to_zero
from flowmart.functions.text import is_decimal, parse_number
from flowmart.operators.relational import union_all
from flowmart.sources.tables import literal_table

# Types that can be inferred for a string column, narrowest first, mapped to their Spark types.
INFERRED_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "fractional": "double",
    "text": "string",
}


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names, raising `ValueError` if that would create duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"column names differ only in case: {', '.join(duplicates)}")
    return df.toDF(*names)


def is_type_mismatch(name: str, data_type: str) -> Column:
    """Return whether a string column's value fails to parse as the numeric `data_type`. Null is never a mismatch."""
    return col(name).isNotNull() & parse_number(col(name), data_type).isNull()


def cast_numeric_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast string columns to numeric types. Invalid values fail the job if `strict`, and become null otherwise."""

    def cast_column(name: str, data_type: str) -> Column:
        parsed = parse_number(col(name), data_type)
        if not strict:
            return parsed
        cast_error = raise_error(
            format_string(f"{name} holds '%s', which is no {data_type}", name)
        )
        return coalesce(parsed, when(col(name).isNotNull(), cast_error))

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, *keep: str
) -> DataFrame:
    """Unpivot `columns` into rows of `index` (zero-based position in `columns`) and `value`.

    Grouping the result summarizes any number of columns in a single scan with one small aggregate.
    """
    cast_exprs = ", ".join(f"CAST(`{name}` AS {data_type})" for name in columns)
    return df.selectExpr(*keep, f"posexplode(array({cast_exprs})) AS (index, value)")


def with_column_names(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `column_name` to `unpivot_columns` output aggregated by `index`. Missing columns get a row of nulls."""
    names = literal_table(
        summary.sparkSession, enumerate(columns), "index int, column_name string"
    )
    return names.join(summary, "index", "left")


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's null count and the narrowest of `INFERRED_TYPES` that fits its non-null values."""
    value = col("value")
    type_rank = (
        when(value.isNull(), 0)
        .when(parse_number(value, "bigint").isNotNull(), 1)
        .when(is_decimal(value), 2)
        .otherwise(3)
    )
    summary = (
        unpivot_columns(df, columns, "string")
        .groupBy("index")
        .agg(
            F.max(type_rank).alias("width"),
            count_if(value.isNull()).alias("missing"),
            F.count(value).alias("present"),
        )
    )
    return (
        with_column_names(summary, columns)
        .select(
            (col("index") + 1).alias("position"),
            "column_name",
            lit(list(INFERRED_TYPES))[null_to_zero("width")].alias("inferred_type"),
            null_to_zero("missing").alias("missing_count"),
            null_to_zero("present").alias("present_count"),
        )
        .orderBy("position")
    )


def apply_inferred_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns according to the `inferred_type` returned by `infer_types`."""
    return df.withColumns(
        {
            name: col(name).cast(INFERRED_TYPES[type_name])
            for name, type_name in types.items()
        }
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, numeric range and maximum string length.

    Each column is read once, in one of three type groups, so that large integers are not compared as
    doubles. Duplicate values are pre-aggregated before the shuffle.
    """
    columns_by_type: dict[str, list[str]] = {}
    for field in df.schema:
        if isinstance(field.dataType, NumericType):
            data_type = (
                "bigint" if isinstance(field.dataType, IntegralType) else "double"
            )
        else:
            data_type = "string"
        columns_by_type.setdefault(data_type, []).append(field.name)
    return union_all(
        _profile_type_group(df, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )


def _profile_type_group(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    value = col("value")
    numeric_value, length = (
        (lit(None), F.length(value)) if data_type == "string" else (value, lit(None))
    )
    summary = (
        unpivot_columns(df, columns, data_type)
        .groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum(when(value.isNull(), col("count"))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(numeric_value.cast("double")).alias("min_value"),
            F.max(numeric_value.cast("double")).alias("max_value"),
            F.max(length.cast("int")).alias("max_length"),
        )
    )
    return (
        with_column_names(summary, columns)
        .drop("index")
        .fillna(0, ["null_count", "distinct_count"])
    )
