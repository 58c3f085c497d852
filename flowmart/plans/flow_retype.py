"""Atomically cast the string columns of an existing table to their target types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from flowmart.functions.logic import any_of
from flowmart.network.cleaning import RETYPED_COLUMNS, ColumnTypes
from flowmart.operators.columns import is_type_mismatch, cast_numeric_columns
from flowmart.operators.relational import union_all
from flowmart.sources.catalog import register_snapshot_view
from flowmart.sources.store import open_store
from flowmart.sources.tables import literal_table

ROWS = "rows"
QUARANTINE = "quarantine"

_ATTEMPT_SCHEMA = (
    "attempt int, column_name string, outcome string, bad_values bigint, "
    "column_type string, table_rows bigint, null_count bigint, value_sum double"
)


def publish_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Publish `df` under `location`, then register it in the catalog as `table`."""
    return register_snapshot_view(
        open_store(df.sparkSession, location).publish({ROWS: df}), ROWS, table
    )


def retype_table(
    spark: SparkSession, table: str, location: str, types: ColumnTypes = RETYPED_COLUMNS
) -> dict[str, int]:
    """Cast a catalog table's string columns to `types` and return the number of invalid values per column.

    If any value is invalid, the whole table is left unchanged. Columns that already have the target type are
    skipped, so the job is safe to rerun.
    """
    df = spark.table(table)
    pending_casts = _get_pending_casts(df, types)
    if not pending_casts:
        return dict.fromkeys(types, 0)
    invalid_counts = df.agg(
        *(
            count_if(is_type_mismatch(name, target_type)).alias(name)
            for name, target_type in pending_casts.items()
        )
    ).first()
    if not any(invalid_counts):
        publish_table(cast_numeric_columns(df, pending_casts), table, location)
    return dict.fromkeys(types, 0) | invalid_counts.asDict()


def quarantine_invalid_rows(
    spark: SparkSession, table: str, location: str, types: ColumnTypes = RETYPED_COLUMNS
) -> DataFrame:
    """Move rows that cannot be cast, unchanged, from `table` to its quarantine table, and return the latter."""
    df = spark.table(table)
    is_invalid = any_of(
        [
            lit(False),
            *(
                is_type_mismatch(*pending_cast)
                for pending_cast in _get_pending_casts(df, types).items()
            ),
        ]
    )
    store = open_store(spark, location).publish(
        {ROWS: df.filter(~is_invalid)}, {QUARANTINE: df.filter(is_invalid)}
    )
    register_snapshot_view(store, ROWS, table)
    return store.read(QUARANTINE)


def retype_or_quarantine(
    spark: SparkSession, table: str, location: str, types: ColumnTypes = RETYPED_COLUMNS
) -> DataFrame:
    """Cast a table's columns. If any values are invalid, quarantine their rows and retry once.

    Returns one row per attempt and column, describing the table immediately after that attempt.
    """
    invalid_counts = retype_table(spark, table, location, types)
    attempts = [_summarize_attempt(spark.table(table), 1, invalid_counts)]
    if any(invalid_counts.values()):
        quarantine_invalid_rows(spark, table, location, types)
        invalid_counts = retype_table(spark, table, location, types)
        attempts.append(_summarize_attempt(spark.table(table), 2, invalid_counts))
    return union_all(attempts)


def _get_pending_casts(df: DataFrame, types: ColumnTypes) -> ColumnTypes:
    return {
        name: target_type
        for name, target_type in types.items()
        if dict(df.dtypes)[name] != target_type
    }


def _summarize_attempt(
    df: DataFrame, attempt: int, invalid_counts: Mapping[str, int]
) -> DataFrame:
    outcome = "refused" if any(invalid_counts.values()) else "retyped"
    sums = {
        name: F.sum(col(name).cast("double")) if outcome == "retyped" else lit(None)
        for name in invalid_counts
    }
    column_stats = df.agg(
        *(
            struct(count("*"), count_if(isnull(name)), sums[name]).alias(name)
            for name in invalid_counts
        )
    ).first()
    summary_rows = (
        (
            attempt,
            name,
            outcome,
            invalid_counts[name],
            dict(df.dtypes)[name],
            *column_stats[name],
        )
        for name in invalid_counts
    )
    return literal_table(df.sparkSession, summary_rows, _ATTEMPT_SCHEMA)
