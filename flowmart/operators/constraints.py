"""Table constraints implemented as DataFrame checks, since Parquet does not enforce any."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from flowmart.functions.logic import any_of, present
from flowmart.functions.text import is_uuid
from flowmart.operators.relational import lookup_join, union_all
from flowmart.sources.tables import Tables
from flowmart.sources.workspace import materialize


class ForeignKey(NamedTuple):
    """A column whose non-null values reference the `id` column of `parent`.

    Deleting a referenced parent row deletes its children if `cascades` is set, and is rejected otherwise.
    """

    column: str
    parent: str
    cascades: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints. If `serial` is set, new rows get an auto-incrementing `id`."""

    name: str
    qualified_name: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...] = ("id",)
    serial: bool = False
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    checks: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    uuids: tuple[str, ...] = ()
    defaults: Mapping[str, Callable[[datetime], Column]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()


class Rule(NamedTuple):
    """A row-level constraint on one column. It is violated only when `broken` is true; null passes."""

    column: str
    problem: str
    broken: Column


class ConstraintError(ValueError):
    """Raised when a change would violate table constraints."""


def not_null_rules(spec: TableSpec) -> list[Rule]:
    """Return NOT NULL rules for the primary key and required columns."""
    return [
        Rule(name, "null", col(name).isNull())
        for name in (*spec.primary_key, *spec.required)
    ]


def value_rules(spec: TableSpec) -> list[Rule]:
    """Return rules for the table's CHECK constraints. Nulls pass."""
    return [
        Rule(name, "check_failed", ~check(col(name)))
        for name, check in spec.checks.items()
    ]


def type_rules(spec: TableSpec) -> list[Rule]:
    """Return rules for maximum length, numeric range and UUID format."""
    return [
        *(
            Rule(name, "too_long", length(name) > limit)
            for name, limit in spec.max_lengths.items()
        ),
        *(Rule(name, "not_uuid", ~is_uuid(col(name))) for name in spec.uuids),
        *(
            Rule(
                name,
                "overflow",
                present(name) & col(name).try_cast(stored_type).isNull(),
            )
            for name, stored_type in spec.columns.items()
            if stored_type != "string"
        ),
    ]


def row_rules(spec: TableSpec) -> list[Rule]:
    """Return all rules that can be evaluated on a single row."""
    return not_null_rules(spec) + type_rules(spec) + value_rules(spec)


def find_violations(
    df: DataFrame, rules: Iterable[Rule], *keep: Column | str
) -> DataFrame:
    """Return one row per rule violation, with the `keep` columns, `column_name` and `problem`.

    Rules on columns missing from `df` are skipped.
    """
    rules = _filter_applicable_constraints(rules, df)
    violation_exprs = (
        when(
            rule.broken,
            struct(
                lit(rule.column).alias("column_name"),
                lit(rule.problem).alias("problem"),
            ),
        )
        for rule in rules
    )
    violations = array_compact(
        array(*violation_exprs).cast(
            "array<struct<column_name: string, problem: string>>"
        )
    )
    return df.filter(any_of(rule.broken for rule in rules)).select(
        *keep, inline(violations)
    )


def find_orphans(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str = "id"
) -> DataFrame:
    """Return child rows whose `column` is not null and has no matching parent row."""
    parent_keys = parent_df.select(col(parent_column).alias(column))
    return child_df.filter(present(column)).join(parent_keys, column, "left_anti")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate key values, with their row count in `holders`. Keys containing a null are ignored."""
    key_counts = (
        df.filter(present(*key))
        .groupBy(*key)
        .agg(count("*").alias("holders"), *aggregates)
    )
    return key_counts.filter(col("holders") > 1)


def format_key(key: Sequence[str]) -> Column:
    """Concatenate the key columns into a '/'-separated string."""
    return concat_ws("/", *(col(name).cast("string") for name in key))


def validate_rows(
    df: DataFrame,
    spec: TableSpec,
    parent_tables: Tables,
    filled_later: Sequence[str] = (),
) -> DataFrame:
    """Add a `reason` column listing the row rules and foreign keys each row violates, or null if it is valid.

    Only columns present in `df` are checked. Columns in `filled_later` are exempt from NOT NULL rules.
    """
    rules = _filter_applicable_constraints(row_rules(spec), df)
    rules = [
        rule
        for rule in rules
        if rule.problem != "null" or rule.column not in filled_later
    ]
    joined = df
    for key in _filter_applicable_constraints(spec.foreign_keys, df):
        match_column = f"_found_{key.column}"
        parent_ids = parent_tables[key.parent].select(
            col("id").alias(key.column), lit(True).alias(match_column)
        )
        joined = lookup_join(joined, parent_ids, [key.column], "left")
        rules.append(
            Rule(
                key.column,
                "no_parent",
                present(key.column) & col(match_column).isNull(),
            )
        )
    reasons = concat_ws(
        ", ", *(when(rule.broken, f"{rule.column}: {rule.problem}") for rule in rules)
    )
    return joined.select(
        *df.columns,
        when(any_of(rule.broken for rule in rules), reasons).alias("reason"),
    )


def audit(
    tables: Tables,
    specs: Iterable[TableSpec],
    changed_keys: Tables | None = None,
    appended: Tables | None = None,
) -> DataFrame:
    """Return the `table_name`, `row_key`, `column_name` and `problem` of every constraint violation.

    `changed_keys` maps each table to the primary keys of its inserted, updated and deleted rows. If provided,
    only constraints involving those rows are checked, and only the key columns of other rows are read.
    For tables with append-only changes, `appended` can supply the new rows directly to avoid
    looking them up.
    """
    specs, appended = list(specs), appended or {}
    parent_names = {key.parent for spec in specs for key in spec.foreign_keys}
    rewritten_parents = parent_names.intersection(changed_keys or ()).difference(
        appended
    )
    missing_ids = {
        name: find_orphans(changed_keys[name].select("id"), "id", tables[name])
        for name in rewritten_parents
    }
    deleted_ids = {name: ids for name, ids in missing_ids.items() if ids.count()}
    return union_all(
        violations.select(lit(spec.name).alias("table_name"), "*")
        for spec in specs
        for violations in _audit_table(
            tables, spec, changed_keys, appended, deleted_ids
        )
    )


def require_no_new_violations(
    before: Tables,
    after: Tables,
    specs: Sequence[TableSpec],
    changed_keys: Tables | None = None,
    appended: Tables | None = None,
) -> None:
    """Raise `ConstraintError` if `after` has constraint violations that are not in `before`."""
    violations = materialize(audit(after, specs, changed_keys, appended))
    if violations.isEmpty():
        return
    examples = violations.subtract(audit(before, specs, changed_keys)).take(5)
    if examples:
        raise ConstraintError(
            f"the change breaks constraints, for example: {[tuple(row) for row in examples]}"
        )


def _audit_table(
    tables: Tables,
    spec: TableSpec,
    changed_keys: Tables | None,
    appended: Tables,
    deleted_ids: Tables,
) -> Iterator[DataFrame]:
    df = tables[spec.name]
    primary_key = list(spec.primary_key)

    def format_violations(
        invalid_rows: DataFrame, key: Sequence[str], column: str, problem: str
    ) -> DataFrame:
        return invalid_rows.select(
            format_key(key).alias("row_key"),
            lit(column).alias("column_name"),
            lit(problem).alias("problem"),
        )

    def filter_by_key(key: Sequence[str], key_values: DataFrame) -> DataFrame:
        return (
            df
            if changed_keys is None
            else lookup_join(df, key_values.select(*key), key, "left_semi")
        )

    if changed_keys is None or spec.name in changed_keys:
        keys_to_check = (changed_keys or tables)[spec.name]
        changed_rows = (
            appended[spec.name]
            if spec.name in appended
            else filter_by_key(primary_key, keys_to_check)
        )
        yield find_violations(
            changed_rows, row_rules(spec), format_key(primary_key).alias("row_key")
        )
        for key, key_values in [
            (primary_key, keys_to_check),
            *((key, changed_rows) for key in spec.unique),
        ]:
            if changed_keys is None or _may_have_duplicates(df, key, key_values):
                yield format_violations(
                    find_duplicate_keys(filter_by_key(key, key_values), key),
                    key,
                    "/".join(key),
                    "repeated",
                )
        for column, parent, _ in spec.foreign_keys:
            yield format_violations(
                find_orphans(changed_rows, column, tables[parent]),
                primary_key,
                column,
                "no_parent",
            )
    for column, parent, _ in spec.foreign_keys:
        if parent in deleted_ids:
            orphans = df.join(deleted_ids[parent].toDF(column), column, "left_semi")
            yield format_violations(orphans, primary_key, column, "no_parent")


def _may_have_duplicates(
    df: DataFrame, key: Sequence[str], key_values: DataFrame
) -> bool:
    """Return False if hashes prove no key in `key_values` is duplicated in `df`, to avoid shuffling string keys."""
    key_types = {name: df.schema[name].dataType for name in key}
    if StringType() not in key_types.values():
        return True
    key_hash = xxhash64(
        *(col(name).try_cast(data_type) for name, data_type in key_types.items())
    ).alias("_hash")
    table_hashes, candidate_hashes = (
        side.filter(present(*key)).select(key_hash) for side in (df, key_values)
    )
    return (
        find_duplicate_keys(
            table_hashes.join(candidate_hashes, "_hash", "left_semi"), ["_hash"]
        ).count()
        > 0
    )


def _filter_applicable_constraints(
    constraints: Iterable[Rule | ForeignKey], df: DataFrame
) -> list:
    return [constraint for constraint in constraints if constraint.column in df.columns]
