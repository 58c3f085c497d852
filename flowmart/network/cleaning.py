"""Parse capture lines into clean flows: cast the columns in `types` to numeric types and fill null categories."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    decode,
    explode,
    lit,
    struct,
    when,
)

from flowmart.functions.flows import NORMAL
from flowmart.operators.columns import is_type_mismatch, cast_numeric_columns
from flowmart.sources.captures import split_fields
from flowmart.sources.tables import FLOW_COLUMNS
from flowmart.sources.workspace import materialize

# Target types for the columns used in report calculations. Ports stay strings because they may be hex or '-'.
RETYPED_COLUMNS = {
    "dur": "float",
    "sbytes": "int",
    "dbytes": "int",
    "stime": "double",
    "ltime": "double",
    "label": "int",
}
# All numeric columns, for tables that are also used for profiling or modeling.
ALL_NUMERIC_COLUMNS = {
    name: data_type for name, data_type in FLOW_COLUMNS.items() if data_type != "string"
}

ColumnTypes = Mapping[str, str]


class CleanedCaptures(NamedTuple):
    """Flows from all accepted capture files, and a load log with one row per file."""

    flows: DataFrame
    log: DataFrame


def fill_category(flows: DataFrame) -> DataFrame:
    """Fill null `attack_cat` values with 'Normal', regardless of the label."""
    return flows.fillna({"attack_cat": NORMAL})


def clean_captures(
    lines: DataFrame, types: ColumnTypes = RETYPED_COLUMNS
) -> CleanedCaptures:
    """Validate and clean capture files, rejecting any file with an invalid line and loading the rest.

    The log contains `file_name`, `status`, `line_count`, `bad_lines` and the `reason` for one invalid line.
    It is computed first and splits only the few lines that fail the fast-path regex. Lines from rejected
    files are then dropped, and the remaining lines are parsed once.
    """
    matches_fast_path = decode("raw_line", "ISO-8859-1").rlike(
        _fast_path_pattern(types)
    )
    log = materialize(
        split_fields(
            lines.select(
                "file_name",
                explode(array(when(~matches_fast_path, col("raw_line")))).alias(
                    "raw_line"
                ),
            )
        )
        .select("file_name", "blank", _rejection_reason(types).alias("reason"))
        .groupBy("file_name", "reason")
        .agg((count("*") - count_if("blank")).alias("lines"))
        .groupBy("file_name")
        .agg(
            when(count("reason") > 0, "rejected").otherwise("loaded").alias("status"),
            F.sum("lines").alias("line_count"),
            F.sum(when(col("reason").isNull(), 0).otherwise(col("lines"))).alias(
                "bad_lines"
            ),
            F.min("reason").alias("reason"),
        )
    )
    accepted = lines.join(
        log.filter(col("status") == "rejected"), "file_name", "left_anti"
    )
    parsed = (
        split_fields(accepted).filter(~col("blank")).select("file_name", *FLOW_COLUMNS)
    )
    return CleanedCaptures(fill_category(cast_numeric_columns(parsed, types)), log)


def clean_lines(lines: DataFrame, types: ColumnTypes = RETYPED_COLUMNS) -> DataFrame:
    """Clean each non-blank line independently. `reason` and `raw_line` are set only for invalid lines."""
    validated = (
        split_fields(lines)
        .filter(~col("blank"))
        .withColumn("reason", _rejection_reason(types))
    )
    invalid_raw_line = when(col("reason").isNotNull(), col("raw_line")).alias(
        "raw_line"
    )
    cleaned = fill_category(cast_numeric_columns(validated, types, strict=False))
    return cleaned.select("file_name", *FLOW_COLUMNS, "reason", invalid_raw_line)


def find_bad_lines(lines: DataFrame, types: ColumnTypes = RETYPED_COLUMNS) -> DataFrame:
    """Return the lines that fail validation, unchanged, with an `errors` array.

    Each error has a `column_name` and its `raw_value`. Extra fields are reported as one error in column '*'.
    """

    def build_error(name: str, value: Column) -> Column:
        return struct(
            lit(name).alias("column_name"), value.cast("string").alias("raw_value")
        )

    errors = array(
        when(col("surplus"), build_error("*", lit(None))),
        *(
            when(is_type_mismatch(name, data_type), build_error(name, col(name)))
            for name, data_type in types.items()
        ),
    )
    invalid_lines = split_fields(lines).filter(_rejection_reason(types).isNotNull())
    return invalid_lines.select(*lines.columns, array_compact(errors).alias("errors"))


def _fast_path_pattern(types: ColumnTypes) -> str:
    """Build a regex for lines with 49 unquoted fields, where each typed field is empty or a short unsigned number."""
    type_patterns = {"int": "[0-9]{0,9}+", "bigint": "[0-9]{0,18}+"}
    type_patterns |= dict.fromkeys(
        ("float", "double"), r"(?:[0-9]{1,30}+(?:\.[0-9]++)?+)?+"
    )
    field_patterns = (
        type_patterns.get(types[name], "") if name in types else '[^,"]*+'
        for name in FLOW_COLUMNS
    )
    return rf"\A{','.join(field_patterns)}\z"


def _rejection_reason(types: ColumnTypes) -> Column:
    """Return the first validation error for a parsed line, or null if it is valid."""
    reason = when(col("surplus"), f"more than {len(FLOW_COLUMNS)} fields")
    for name, data_type in types.items():
        reason = reason.when(
            is_type_mismatch(name, data_type), f"{name} is no {data_type}"
        )
    return reason
