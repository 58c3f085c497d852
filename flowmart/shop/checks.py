"""Data quality checks for the stored shop tables and incoming writes. Violations are reported, not fixed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    trim,
    when,
)

from flowmart.functions.logic import present
from flowmart.functions.numbers import null_to_zero
from flowmart.operators import constraints
from flowmart.operators.constraints import Rule, TableSpec
from flowmart.operators.relational import lookup_join, union_all
from flowmart.shop.incoming import (
    get_lines_with_order_id,
    new_orders,
    deduplicate_incoming,
)
from flowmart.shop.reports import line_total
from flowmart.shop.schema import ACCOUNTS, CATALOG, ITEMS, ORDERS, REVIEWS, TABLE_SPECS
from flowmart.sources.tables import Tables

# Maps each stored table to its incoming source table.
_SOURCE_TABLE_BY_TARGET = {
    CATALOG.name: "new_products",
    ACCOUNTS.name: "new_accounts",
    REVIEWS.name: "change_requests",
    ORDERS.name: "new_orders",
    ITEMS.name: "new_order_items",
}

# Foreign keys of the incoming tables, as (table, column, parent table, parent column).
_INCOMING_FOREIGN_KEYS = (
    ("new_orders", "customer_id", ACCOUNTS.name, "id"),
    ("new_order_items", "product_id", CATALOG.name, "id"),
    ("new_order_items", "request_id", "new_orders", "request_id"),
    ("change_requests", "product_id", CATALOG.name, "id"),
    ("change_requests", "customer_id", ACCOUNTS.name, "id"),
)


def check_not_null(incoming: Tables) -> DataFrame:
    """Find incoming rows with a null in a required column that has no default."""

    def get_rules(spec: TableSpec) -> list[Rule]:
        return [
            rule
            for rule in constraints.not_null_rules(spec)
            if rule.column not in spec.defaults
        ]

    return _find_incoming_violations(
        incoming, get_rules, CATALOG, ACCOUNTS, ITEMS, REVIEWS
    ).drop("problem")


def check_predicates(incoming: Tables) -> DataFrame:
    """Find incoming rows with an unknown category or an out-of-range price, stock, quantity or rank."""
    return _find_incoming_violations(
        incoming, constraints.value_rules, CATALOG, ITEMS, REVIEWS
    ).drop("problem")


def check_type_bounds(incoming: Tables) -> DataFrame:
    """Find incoming values that exceed the target column's length or numeric range, or are invalid UUIDs."""
    return _find_incoming_violations(
        incoming, constraints.type_rules, CATALOG, ORDERS, ITEMS, REVIEWS
    )


def check_unique(shop: Tables, incoming: Tables) -> DataFrame:
    """Find emails, order ids and item keys that would be duplicated if all incoming rows were inserted."""

    def find_duplicates(
        constraint_name: str, key: Column, stored_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        all_keys = (
            stored_df.select(key, lit(True))
            .union(incoming_df.select(key, lit(False)))
            .toDF("key_value", "stored")
        )
        counts = count_if("stored").alias("stored_rows"), count_if(
            ~col("stored")
        ).alias("incoming_rows")
        duplicates = constraints.find_duplicate_keys(all_keys, ["key_value"], *counts)
        return duplicates.select(
            lit(constraint_name).alias("constraint_name"),
            "key_value",
            "stored_rows",
            "incoming_rows",
        )

    item_key = concat(lower("order_id"), lit("/"), col("product_id").cast("string"))
    return union_all(
        [
            find_duplicates(
                "account_email",
                col("email"),
                shop[ACCOUNTS.name],
                deduplicate_incoming(incoming, "new_accounts"),
            ),
            find_duplicates(
                "order_id", lower("id"), shop[ORDERS.name], new_orders(incoming)
            ),
            find_duplicates(
                "order_item",
                item_key,
                shop[ITEMS.name],
                get_lines_with_order_id(incoming),
            ),
        ]
    )


def check_foreign_keys(shop: Tables, incoming: Tables) -> DataFrame:
    """Find stored and incoming rows that reference a missing parent row."""

    def format_violations(
        table_name: str, key_columns: list[str], column: str, orphans: DataFrame
    ) -> DataFrame:
        return orphans.select(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            constraints.format_key(key_columns).alias("row_key"),
            col(column).cast("string").alias("missing_value"),
        )

    violation_dfs = []
    for spec in TABLE_SPECS:
        for column, parent_table, _ in spec.foreign_keys:
            orphans = constraints.find_orphans(
                shop[spec.name], column, shop[parent_table]
            )
            violation_dfs.append(
                format_violations(spec.name, list(spec.primary_key), column, orphans)
            )
    for table_name, column, parent_table, parent_column in _INCOMING_FOREIGN_KEYS:
        parent_df = (
            shop[parent_table] if parent_table in shop else incoming[parent_table]
        )
        orphans = constraints.find_orphans(
            incoming[table_name], column, parent_df, parent_column
        )
        violation_dfs.append(
            format_violations(
                table_name, incoming[table_name].columns[:1], column, orphans
            )
        )
    return union_all(violation_dfs).distinct()


def order_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose stored total cannot be reconciled with their items, with the first applicable reason."""
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum(line_total()).alias("items_total"),
        bool_and(present("quantity", "price")).alias("complete"),
    )
    difference = col("total_amount") - col("items_total")
    mismatch_reason = (
        when(col("item_count").isNull(), "no_items")
        .when(col("total_amount").isNull(), "no_total")
        .when(~col("complete"), "incomplete_items")
        .when(difference != 0, "differs")
    )
    return (
        orders.select(col("id").alias("order_id"), "total_amount")
        .join(item_totals, "order_id", "left")
        .select(
            "order_id",
            mismatch_reason.alias("problem"),
            null_to_zero("item_count").alias("item_count"),
            "total_amount",
            "items_total",
            difference.alias("difference"),
        )
        .filter(present("problem"))
    )


def email_key() -> Column:
    """Return the account email, trimmed and lowercased."""
    return lower(trim("email")).alias("email_key")


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Find accounts whose emails pass the unique constraint only because of case or surrounding spaces."""
    normalized = accounts.select("id", "email", email_key())
    duplicate_keys = constraints.find_duplicate_keys(
        normalized, ["email_key"], F.min("id").alias("first_id")
    )
    return lookup_join(normalized, duplicate_keys, ["email_key"]).select(
        "id", "email", "email_key", "first_id", col("holders").alias("group_size")
    )


def _find_incoming_violations(
    incoming: Tables, get_rules: Callable[[TableSpec], list[Rule]], *specs: TableSpec
) -> DataFrame:
    """Validate incoming rows against each target table's rules. Deduplicate last, when only the few violations remain."""
    violation_dfs = []
    for spec in specs:
        df = _get_incoming_rows(spec, incoming)
        violations = constraints.find_violations(
            df, get_rules(spec), col(df.columns[0]).alias("row_id")
        )
        if spec is ORDERS:
            violations = violations.replace("id", "order_id", "column_name")
        violation_dfs.append(
            violations.select(
                lit(_SOURCE_TABLE_BY_TARGET[spec.name]).alias("table_name"),
                "column_name",
                "row_id",
                "problem",
            )
        )
    return union_all(violation_dfs).distinct()


def _get_incoming_rows(spec: TableSpec, incoming: Tables) -> DataFrame:
    """Return the incoming rows for a target table, using the target's column names."""
    df = incoming[_SOURCE_TABLE_BY_TARGET[spec.name]]
    if spec is REVIEWS:
        return df.filter(col("kind") == "add_review")
    return df.withColumnRenamed("order_id", "id") if spec is ORDERS else df
