"""Create and load the shop's catalog tables, enforcing their constraints."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct, when
from pyspark.sql.types import StructType

from flowmart.functions.logic import present
from flowmart.operators.changes import conform_to_schema
from flowmart.operators.constraints import TableSpec, find_duplicate_keys, validate_rows
from flowmart.operators.relational import (
    lookup_join,
    global_aggregate,
    union_all,
    drop_duplicates_by_hash,
)
from flowmart.shop.schema import TABLE_SPECS, read_shop
from flowmart.sources.catalog import append_rows, create_table
from flowmart.sources.files import pin_settings, read_pinned_settings
from flowmart.sources.store import Snapshot, open_store
from flowmart.sources.tables import CATALOG_PREFIX, SCHEMAS, Tables
from flowmart.sources.workspace import materialize


class ShopLoadResult(NamedTuple):
    """The loaded tables and their rejected rows, both keyed by source table name."""

    tables: Tables
    rejects: Snapshot


def load_shop(
    spark: SparkSession,
    source: Tables,
    location: str,
    prefix: str = "",
    buckets: int | None = None,
) -> ShopLoadResult:
    """Load the five tables into the products, customers and sales namespaces, each prefixed with `prefix`.

    Rows that violate a constraint or reference a missing parent are rejected with a `reason`. Rows
    whose primary key already exists are skipped, so repeating or resuming a load is idempotent.
    Accounts are deduplicated by email, keeping the existing row or else the one with the lowest id.

    Missing tables are created under `location`. With `buckets`, which is fixed per location, orders
    and their items are co-bucketed so that they join without a shuffle. Once a change batch has been
    applied to the location, further rows must also be added through a batch.
    """
    if open_store(spark, get_changes_folder(location)).version:
        raise ValueError(f"the shop in {location} has been changed since it was loaded")
    pin_settings(spark, location, buckets=buckets)
    open_loaded_shop(spark, location, prefix)
    loaded_tables, rejects = {}, {}
    for spec in TABLE_SPECS:
        table = prefix + spec.qualified_name
        key_cols = list(spec.primary_key)
        new_rows_df = source[spec.name].join(spark.table(table), key_cols, "left_anti")
        validated_df = materialize(
            _flag_unique_violations(
                validate_rows(new_rows_df, spec, loaded_tables),
                spark.table(table),
                spec,
            )
        )
        inserts_df = drop_duplicates_by_hash(
            conform_to_schema(validated_df.filter(col("reason").isNull()), spec),
            key_cols,
        )
        # Rebalance on the bucket key; otherwise every task would write a file for every bucket.
        append_rows(
            table,
            (
                inserts_df.hint("rebalance", buckets, key_cols[0])
                if buckets
                else inserts_df
            ),
        )
        loaded_tables[spec.name] = spark.table(table)
        rejects[spec.name] = validated_df.filter(present("reason"))
    return ShopLoadResult(
        loaded_tables, open_store(spark, f"{location}/rejects").publish(rejects)
    )


def is_shop_loaded(spark: SparkSession, folder: str) -> bool:
    """Return whether `load_shop` has been run with `folder` as its location."""
    return "buckets" in read_pinned_settings(spark, folder)


def open_loaded_shop(spark: SparkSession, location: str, prefix: str = "") -> Tables:
    """Return the tables under a `load_shop` location, registering any that are missing from the session catalog."""
    pinned_buckets = read_pinned_settings(spark, location)["buckets"]
    buckets = int(pinned_buckets) if pinned_buckets.isdigit() else None
    for spec in TABLE_SPECS:
        namespace, name = spec.qualified_name.split(".")
        namespace_path = f"{location}/{namespace}"
        schema = StructType.fromDDL(SCHEMAS[spec.name])
        create_table(
            spark,
            prefix + spec.qualified_name,
            schema,
            f"{namespace_path}/{name}",
            namespace_path,
            buckets,
        )
    return read_shop(spark, CATALOG_PREFIX + prefix)


def get_changes_folder(location: str) -> str:
    """Return the folder where change batches for a loaded shop are published."""
    return f"{location}/changes"


def compute_load_counts(load_result: ShopLoadResult) -> DataFrame:
    """Return each table's current row count and the number of rows rejected by this load."""
    return union_all(
        load_result.tables[spec.name].agg(
            lit(spec.qualified_name).alias("table_name"),
            count("*").alias("loaded_rows"),
            global_aggregate(load_result.rejects.read(spec.name), count("*")).alias(
                "rejected_rows"
            ),
        )
        for spec in TABLE_SPECS
    )


def _flag_unique_violations(
    validated_df: DataFrame, table: DataFrame, spec: TableSpec
) -> DataFrame:
    """Append a violation to `reason` for rows that share a unique key with an existing row or one with a lower id."""
    for key_cols in spec.unique:
        all_keys_df = union_all(
            df.select(*key_cols, "id", lit(df is validated_df).alias("is_new"))
            for df in (table, validated_df)
        )
        duplicate_keys_df = find_duplicate_keys(
            all_keys_df, key_cols, F.min(struct("is_new", "id"))["id"].alias("holder")
        )
        duplicate_reason = when(
            col("id") != col("holder"),
            concat_ws(", ", "reason", lit(f"{'/'.join(key_cols)}: repeated")),
        )
        flagged_df = lookup_join(
            validated_df, duplicate_keys_df, key_cols, "left"
        ).withColumn("reason", coalesce(duplicate_reason, "reason"))
        validated_df = flagged_df.select(validated_df.columns)
    return validated_df
