"""Namespaces and tables in Spark's catalog, always addressed as `namespace.table`."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowmart.sources.files import Folder
from flowmart.sources.store import Snapshot


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    namespace_location: str,
    buckets: int | None = None,
) -> None:
    """Create a Parquet table with the given schema, and its namespace, if they do not exist.

    The table is external, so existing data at `location` is preserved and becomes part of it.
    If `buckets` is set, rows are hashed into that many buckets by the first column.
    """
    _create_namespace(spark, table, namespace_location)
    bucket_clause = (
        f"CLUSTERED BY ({_quote_identifier(schema.names[0])}) INTO {buckets:d} BUCKETS"
        if buckets
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} ({schema.toNullable().toDDL()})"
        f" USING parquet {bucket_clause} LOCATION {_quote_uri(spark, location)}"
    )
    if spark.table(table).schema.simpleString() != schema.simpleString():
        raise ValueError(
            f"{table} exists, but not with the schema {schema.simpleString()}"
        )


def append_rows(table: str, rows: DataFrame) -> None:
    """Append to an existing table, matching columns by name."""
    rows.select(rows.sparkSession.table(table).columns).write.insertInto(table)


def register_snapshot_view(snapshot: Snapshot, name: str, table: str) -> DataFrame:
    """Register the snapshot table `name` as the catalog view `table`, and return the view as a DataFrame.

    The view selects from external tables that point to the data folders, so it switches between
    versions atomically, even when rows were appended or column types have changed.
    """
    spark = snapshot.spark
    schema = snapshot.read(name).schema
    namespace_location = f"{snapshot.root}/_namespace"
    folders, selects = snapshot.folders(name), []
    if base := snapshot.base(name):
        create_table(
            spark,
            base_table := f"{table}_{_short_hash(base)}",
            schema,
            folders.pop(0),
            namespace_location,
        )
        selects.append(f"SELECT * FROM {_quote_identifier(base_table)}")

    _create_namespace(spark, table, namespace_location)
    parts_table = _quote_identifier(
        f"{table}_{_short_hash(snapshot.root, name, schema.simpleString())}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {parts_table} ({schema.toNullable().toDDL()}, _part STRING)"
        f" USING parquet PARTITIONED BY (_part) LOCATION {_quote_uri(spark, f'{snapshot.root}/{name}')}"
    )
    partition_specs = " ".join(
        f"PARTITION (_part = '{_short_hash(folder)}') LOCATION {_quote_uri(spark, folder)}"
        for folder in folders
    )
    spark.sql(f"ALTER TABLE {parts_table} ADD IF NOT EXISTS {partition_specs}")
    selects.append(
        f"SELECT * EXCEPT (_part) FROM {parts_table} WHERE _part IN ({', '.join(repr(_short_hash(path)) for path in folders)})"
    )

    if spark.catalog.tableExists(table):
        if spark.table(table).columns != schema.names:
            raise ValueError(
                f"{table} exists, but not with the schema {schema.simpleString()}"
            )
        # Dropping an external table removes only its catalog entry, not its data files.
        if spark.catalog.getTable(table).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {_quote_identifier(table)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(table)} AS {' UNION ALL '.join(selects)}"
    )
    return spark.table(table)


def _create_namespace(spark: SparkSession, table: str, location: str) -> None:
    namespace, dot, _ = table.rpartition(".")
    if not dot:
        raise ValueError(f"{table} is not of the form namespace.table")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_uri(spark, location)}"
    )


def _short_hash(*values: str) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_uri(spark: SparkSession, path: str) -> str:
    return "'" + Folder(spark, path).uri.replace("\\", "\\\\").replace("'", "\\'") + "'"
