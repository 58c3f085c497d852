"""Set-based inserts, updates and deletes that derive the next table snapshot from the current one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from flowmart.functions.logic import any_of, present
from flowmart.functions.numbers import null_to_zero
from flowmart.operators.constraints import TableSpec, format_key, validate_rows
from flowmart.operators.ordered import with_row_number
from flowmart.operators.relational import union_all
from flowmart.sources.tables import Tables
from flowmart.sources.workspace import materialize


class InsertResult(NamedTuple):
    """The rows to append, materialized with their generated values, and the `reason` for each rejected row."""

    added: DataFrame
    refused: DataFrame


class DeleteResult(NamedTuple):
    """The affected tables after a delete, and the `table_name`, `id` and `outcome` of each target or cascaded row."""

    tables: dict[str, DataFrame]
    outcomes: DataFrame


def with_defaults(
    df: DataFrame, spec: TableSpec, batch_time: datetime, for_null: Sequence[str] = ()
) -> DataFrame:
    """Add missing columns with their defaults. Explicit nulls are preserved, except in the `for_null` columns.

    Random defaults change on every evaluation, so `materialize` the result immediately.
    """
    values = {
        name: default(batch_time)
        for name, default in spec.defaults.items()
        if name not in df.columns
    }
    values |= {
        name: coalesce(name, spec.defaults[name](batch_time)) for name in for_null
    }
    return df.withColumns(values)


def conform_to_schema(df: DataFrame, spec: TableSpec, *keep: str) -> DataFrame:
    """Select the table columns present in `df`, ordered and cast to match the schema, followed by `keep`."""
    cast_columns = (
        col(name).cast(data_type)
        for name, data_type in spec.columns.items()
        if name in df.columns
    )
    return df.select(*cast_columns, *keep)


def assign_serial_ids(
    table: DataFrame, new_rows: DataFrame, order_col: str
) -> DataFrame:
    """Add a sequential `id` ordered by `order_col`, starting after the maximum in `table`, or at 1 if there is none."""
    (max_id,) = table.agg(null_to_zero(F.max("id"))).first()
    return with_row_number(new_rows, [order_col], "id").withColumn(
        "id", col("id") + max_id
    )


def skip_conflicts(
    table: DataFrame, new_rows: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the first row, and drop keys already in `table`. Keys with a null never conflict."""
    deduplicated = (
        new_rows.groupBy(*key_cols, when(~present(*key_cols), col(order_col)))
        .agg(min_by(struct(*new_rows.columns), order_col).alias("_row"))
        .join(table.select(*key_cols), list(key_cols), "left_anti")
    )
    return deduplicated.select("_row.*")


def insert(
    tables: Tables,
    spec: TableSpec,
    new_rows: DataFrame,
    order_col: str,
    batch_time: datetime,
) -> InsertResult:
    """Compute the result of inserting `new_rows` into a table, as if they were inserted sequentially.

    `new_rows` has a subset of the table's columns plus the unique column `order_col`, which both outputs retain.
    Rows that violate a constraint or have a duplicate key are rejected.
    """
    generated_columns = {*spec.defaults, *(spec.primary_key if spec.serial else ())}
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in spec.columns.items()
        if name not in new_rows.columns and name not in generated_columns
    }
    new_rows = new_rows.withColumns(
        null_columns
        | {name: lower(name) for name in spec.uuids if name in new_rows.columns}
    )
    validated = materialize(
        with_defaults(validate_rows(new_rows, spec, tables), spec, batch_time)
    )
    refused = validated.filter(present("reason")).select(order_col, "reason")
    added = valid = conform_to_schema(
        validated.filter(col("reason").isNull()), spec, order_col
    )

    table = tables[spec.name]
    provided_keys = [
        key
        for key in (spec.primary_key, *spec.unique)
        if set(key) <= set(new_rows.columns)
    ]
    for key in provided_keys:
        added = skip_conflicts(table, added, key, order_col)
    if spec.serial and "id" not in new_rows.columns:
        added = materialize(
            conform_to_schema(
                assign_serial_ids(table, added, order_col), spec, order_col
            )
        )
    elif provided_keys:
        added = materialize(added)
    if provided_keys:
        conflicts = valid.join(added, order_col, "left_anti")
        refused = refused.unionByName(
            conflicts.select(order_col, lit("key_taken").alias("reason"))
        )
    return InsertResult(added, refused)


def update(
    table: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns on the rows matching `condition`. All new values are computed from the original row."""
    types = {field.name: field.dataType for field in table.schema}
    return table.withColumns(
        {
            name: when(condition, value.cast(types[name])).otherwise(col(name))
            for name, value in values.items()
        }
    )


def update_from(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite columns with the matching columns of `updates`, which must have at most one row per `id`."""
    update_cols = [name for name in updates.columns if name != "id"]
    joined = table.join(
        updates.select("id", struct(*update_cols).alias("_new")), "id", "left"
    )
    return update(
        joined, present("_new"), {name: col("_new")[name] for name in update_cols}
    ).select(table.columns)


def delete(tables: Tables, specs: Sequence[TableSpec], targets: Tables) -> DeleteResult:
    """Delete the rows whose `id` is in `targets` (keyed by table name), preserving referential integrity.

    Each target's outcome is 'not_found', 'refused' (referenced by a non-cascading foreign key) or 'deleted'.
    Rows that reference a deleted row through a cascading foreign key are also deleted and marked 'cascaded'.
    Their tables must not have child tables or appear in `targets`.
    """
    outcomes_by_table = {
        name: materialize(_resolve_delete_outcomes(tables, specs, name, ids))
        for name, ids in targets.items()
    }
    deleted_ids = {
        name: outcomes.filter(col("outcome") == "deleted").select("id")
        for name, outcomes in outcomes_by_table.items()
    }
    remaining = {
        name: tables[name].join(ids, "id", "left_anti")
        for name, ids in deleted_ids.items()
    }

    parent_tables = {fk.parent for spec in specs for fk in spec.foreign_keys}
    for spec in specs:
        cascading_fks = [
            fk for fk in spec.foreign_keys if fk.cascades and fk.parent in deleted_ids
        ]
        if not cascading_fks:
            continue
        if spec.name in parent_tables or spec.name in targets:
            raise ValueError(
                f"cannot cascade into {spec.name}, which has children or targets of its own"
            )
        child = tables[spec.name]
        for fk in cascading_fks:
            marker_col = f"_gone_{fk.column}"
            child = child.join(
                deleted_ids[fk.parent].toDF(marker_col),
                col(fk.column) == col(marker_col),
                "left",
            )
        is_orphaned = any_of(present(f"_gone_{fk.column}") for fk in cascading_fks)
        remaining[spec.name] = child.filter(~is_orphaned).select(
            tables[spec.name].columns
        )
        outcomes_by_table[spec.name] = child.filter(is_orphaned).select(
            "id", lit("cascaded").alias("outcome")
        )

    outcomes = union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in outcomes_by_table.items()
    )
    return DeleteResult(remaining, outcomes)


def diff_snapshots(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the `row_key` and `change` of each row 'inserted', 'updated' or 'deleted' between two table snapshots.

    For updates, `columns` lists the changed columns.
    """
    key_cols = list(spec.primary_key)
    value_cols = [name for name in spec.columns if name not in key_cols]
    old, new = col("old"), col("new")
    joined = before.select(*key_cols, struct(*value_cols).alias("old")).join(
        after.select(*key_cols, struct(*value_cols).alias("new")), key_cols, "full"
    )
    changed_cols = concat_ws(
        ", ", *(when(~old[name].eqNullSafe(new[name]), name) for name in value_cols)
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        format_key(key_cols).alias("row_key"),
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
        .alias("change"),
        when(present("old", "new"), changed_cols).alias("columns"),
    )


def _resolve_delete_outcomes(
    tables: Tables, specs: Sequence[TableSpec], table_name: str, ids: DataFrame
) -> DataFrame:
    existing = tables[table_name].select("id", lit("deleted").alias("outcome"))
    outcomes = (
        ids.select("id").filter(present("id")).distinct().join(existing, "id", "left")
    )
    referenced_ids = [
        tables[spec.name].select(col(fk.column).alias("_in_use"))
        for spec in specs
        for fk in spec.foreign_keys
        if fk.parent == table_name and not fk.cascades
    ]
    if referenced_ids:
        outcomes = outcomes.join(
            union_all(referenced_ids).distinct(), col("id") == col("_in_use"), "left"
        )
        outcomes = update(
            outcomes, present("outcome", "_in_use"), {"outcome": lit("refused")}
        )
    return outcomes.select("id", coalesce("outcome", lit("not_found")).alias("outcome"))
