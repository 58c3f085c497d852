"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowmart.functions.times import to_utc
from flowmart.sources.files import Folder
from flowmart.sources.tables import FLOW_COLUMNS, SCHEMAS, literal_table


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def recorded_plans():
    """Yield a list that captures the physical plan of every DataFrame collected or written as Parquet."""
    plans = []

    def with_plan_capture(action, get_df):
        def wrapper(target, *args, **kwargs):
            plans.append(get_df(target)._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    with (
        patch.object(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
        ),
        patch.object(
            DataFrame, "collect", with_plan_capture(DataFrame.collect, lambda df: df)
        ),
    ):
        yield plans


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_before_publishing(after=0):
    """Allow `after` commits, then simulate a crash between writing the next version's files and committing it."""
    attempts = count()
    create_record = Folder.create_record

    def create_or_crash(*args):
        if next(attempts) >= after:
            raise SimulatedCrash
        create_record(*args)

    with patch.object(Folder, "create_record", create_or_crash):
        yield


def table(spark, table_name, records):
    """Create a DataFrame with the named input table's schema from tuples in column order."""
    return literal_table(spark, records, SCHEMAS[table_name])


def make_flow(**values):
    """Build a flow table row, defaulting unspecified columns to null."""
    return tuple(values.get(name) for name in FLOW_COLUMNS)


def make_flow_table(spark, records):
    return table(spark, "network_traffic", records)


def make_capture_line(**fields):
    """Build a capture file line, leaving unspecified fields empty."""
    return ",".join(str(fields.get(name, "")) for name in FLOW_COLUMNS).encode(
        "latin-1"
    )


def write_capture(path, lines, line_end=b"\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"".join(line + line_end for line in lines))


def write_tables(data_dir, records_by_table):
    """Append each table's tuples as a new Parquet file under `data_dir`."""
    for table_name, records in records_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
        (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table,
            data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def rows(df, *columns):
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def sorted_rows(df, *columns):
    return in_order(rows(df, *columns))


def in_order(records):
    """Sort tuples by their non-float values, then by their rounded float values, with nulls last."""

    def sort_key(record):
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value)
            for value in record
        ]
        return exact_key, [
            round(value, 9) for value in record if isinstance(value, float)
        ]

    return sorted(records, key=sort_key)


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = f"{data_dir}/{table_name}.parquet"
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result.

    Row order is checked only if the query has an unindented ORDER BY on a new line.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    normalize_order = list if "\nORDER BY" in sql else in_order
    assert_same_rows(
        normalize_order(_to_tuples(actual)), normalize_order(_to_tuples(expected))
    )


def assert_same_rows(actual, expected):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
            and abs(got - wanted) < 1e-4
        )
    return got == wanted


def _get_column_types(arrow_table):
    return [
        (
            column.name,
            "timestamp" if pa.types.is_timestamp(column.type) else str(column.type),
        )
        for column in arrow_table.schema
    ]


def _to_tuples(arrow_table):
    def normalize_value(value):
        return (
            to_utc(value).replace(tzinfo=None) if isinstance(value, datetime) else value
        )

    return list(
        zip(
            *(
                [normalize_value(value) for value in column.to_pylist()]
                for column in arrow_table.columns
            )
        )
    )
