"""Stages that apply incoming writes to the shop tables.

Each stage takes the current tables, the incoming writes and the batch timestamp, and returns a
`Change`. Stages do not commit: `flowmart.plans.shop_changes` chains them and publishes the results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, stack, struct, when

from flowmart.functions.logic import present
from flowmart.functions.numbers import INT_MAX, null_to_zero
from flowmart.operators.changes import (
    delete,
    insert,
    update,
    update_from,
    with_defaults,
)
from flowmart.operators.constraints import TableSpec, find_duplicate_keys
from flowmart.operators.ledger import apply_ledger_entries
from flowmart.operators.relational import lookup_join, union_all
from flowmart.shop.checks import email_key
from flowmart.shop.incoming import (
    get_lines_with_order_id,
    new_orders,
    get_new_reviews,
    deduplicate_incoming,
    get_requests_by_kind,
)
from flowmart.shop.schema import ACCOUNTS, CATALOG, ITEMS, ORDERS, REVIEWS, TABLE_SPECS
from flowmart.sources.tables import Tables
from flowmart.sources.workspace import materialize


@dataclass(frozen=True)
class Change:
    """The table changes and outcomes produced by one stage.

    Attributes:
        outcomes: Stage-specific report of what was done.
        refused: Rejected incoming rows, as two columns: the row id and the rejection reason.
        added: Rows to append, keyed by table name.
        replaced: Full replacement tables, keyed by table name.
        touched: Optionally identifies the changed rows of a replaced table by primary key.
        added_is_materialized: Whether `added` is already materialized, which avoids a second scratch copy.
    """

    outcomes: DataFrame
    refused: DataFrame | None = None
    added: Tables = field(default_factory=dict)
    replaced: Tables = field(default_factory=dict)
    touched: Tables = field(default_factory=dict)
    added_is_materialized: bool = False


Stage = Callable[[Tables, Tables, datetime], Change]


def insert_products(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Insert valid products with sequential ids. Null stock defaults to 0, and duplicate names are allowed."""
    products = with_defaults(
        deduplicate_incoming(incoming, "new_products"),
        CATALOG,
        batch_time,
        for_null=["stock_quantity"],
    )
    return _insert(shop, CATALOG, products, "request_id", batch_time)


def insert_accounts(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Insert complete sign-ups with sequential ids, rejecting exact duplicates of a stored or earlier email."""
    return _insert(
        shop,
        ACCOUNTS,
        deduplicate_incoming(incoming, "new_accounts"),
        "request_id",
        batch_time,
    )


def insert_reviews(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Insert valid reviews with sequential ids. The referenced product and customer must exist."""
    return _insert(shop, REVIEWS, get_new_reviews(incoming), "request_id", batch_time)


def insert_orders_returning(
    shop: Tables, incoming: Tables, batch_time: datetime
) -> Change:
    """Insert valid orders that have no id, assigning each a random UUID. Order lines are ignored."""
    orders = new_orders(incoming).filter(col("id").isNull()).drop("id")
    return _insert(shop, ORDERS, orders, "request_id", batch_time)


def insert_order_items(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Insert valid lines into existing orders that do not already contain the product.

    Stock and order totals are not updated.
    """
    return _insert(
        shop, ITEMS, get_lines_with_order_id(incoming), "line_id", batch_time
    )


def soft_delete(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Flag the requested accounts as deleted, retaining them and all rows that reference them."""
    accounts = shop[ACCOUNTS.name]
    requests = get_requests_by_kind(
        incoming, "soft_delete", "customer_id"
    ).withColumnRenamed("customer_id", "id")
    updates = materialize(requests.select("id", lit(True).alias("deleted")).distinct())
    return Change(
        outcomes=updates.join(accounts, "id", "left_semi"),
        refused=requests.join(accounts, "id", "left_anti").select(
            "request_id", lit("not_found")
        ),
        replaced={ACCOUNTS.name: update_from(accounts, updates)},
        touched={ACCOUNTS.name: updates},
    )


def adjust_stock(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Apply each product's net stock delta, rejecting all of its requests if the result is out of range."""
    catalog = shop[CATALOG.name]
    requests = get_requests_by_kind(
        incoming, "adjust_stock", "product_id", "delta"
    ).withColumnRenamed("product_id", "id")
    old_stock = col("stock_quantity")
    net_delta = null_to_zero("net_delta")
    is_out_of_range = ~(old_stock + net_delta).between(0, INT_MAX)
    stock_levels = materialize(
        catalog.join(
            requests.groupBy("id").agg(F.sum("delta").alias("net_delta")), "id", "left"
        ).select(
            "id",
            old_stock.alias("old_stock"),
            net_delta.alias("net_delta"),
            is_out_of_range.alias("refused"),
            when(is_out_of_range, old_stock)
            .otherwise(old_stock + net_delta)
            .cast("int")
            .alias("stock_quantity"),
        )
    )
    rejected = requests.join(stock_levels, "id", "left").filter(
        ~present("old_stock", "delta") | col("refused")
    )
    return Change(
        outcomes=stock_levels,
        refused=rejected.select(
            "request_id", _stock_rejection_reason(present("old_stock"))
        ),
        replaced={
            CATALOG.name: update_from(
                catalog,
                stock_levels.filter(net_delta != 0).select("id", "stock_quantity"),
            )
        },
        touched={CATALOG.name: stock_levels.filter(net_delta != 0)},
    )


def stock_changes_in_order(
    shop: Tables, incoming: Tables, batch_time: datetime
) -> Change:
    """Apply stock deltas sequentially in request order, rejecting any that would put the stock out of range."""
    catalog = shop[CATALOG.name]
    opening_stock = catalog.select(
        col("id").alias("product_id"), col("stock_quantity").alias("opening")
    )
    requests = get_requests_by_kind(incoming, "adjust_stock", "product_id", "delta")
    requests = materialize(requests.join(opening_stock, "product_id", "left"))

    entries = requests.filter(present("opening")).withColumnsRenamed(
        {"product_id": "account", "request_id": "sequence"}
    )
    processed = apply_ledger_entries(entries, 0, INT_MAX).select(
        col("sequence").alias("request_id"),
        col("account").alias("product_id"),
        col("delta").cast("int"),
        when(col("applied"), "applied").otherwise("refused").alias("outcome"),
        col("balance").cast("int").alias("stock_after"),
    )
    unmatched = (
        requests.filter(col("opening").isNull())
        .drop("opening")
        .withColumn("outcome", lit("no_product"))
    )
    ledger = materialize(processed.unionByName(unmatched, allowMissingColumns=True))

    is_applied = col("outcome") == "applied"
    closing_stock = (
        ledger.filter(is_applied)
        .groupBy(col("product_id").alias("id"))
        .agg(max_by("stock_after", "request_id").alias("stock_quantity"))
    )
    return Change(
        outcomes=ledger,
        refused=ledger.filter(~is_applied).select(
            "request_id", _stock_rejection_reason(present("stock_after"))
        ),
        replaced={CATALOG.name: update_from(catalog, closing_stock)},
        touched={CATALOG.name: closing_stock},
    )


def delete_cascade(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Delete the requested products and accounts, cascading to reviews, unless orders still reference them."""
    requests = {
        CATALOG.name: get_requests_by_kind(
            incoming, "delete_product", "product_id"
        ).toDF("request_id", "id"),
        ACCOUNTS.name: get_requests_by_kind(
            incoming, "delete_account", "customer_id"
        ).toDF("request_id", "id"),
    }
    deletion = delete(shop, TABLE_SPECS, requests)
    outcome = coalesce("outcome", lit("not_found"))
    rejected = (
        union_all(
            df.withColumn("table_name", lit(name)) for name, df in requests.items()
        )
        .join(deletion.outcomes, ["table_name", "id"], "left")
        .filter(outcome != "deleted")
        .select(
            "request_id", when(outcome == "refused", "still_in_use").otherwise(outcome)
        )
    )
    touched = {
        name: deletion.outcomes.filter(col("table_name") == name)
        for name in deletion.tables
    }
    return Change(
        deletion.outcomes, rejected, replaced=deletion.tables, touched=touched
    )


def merge_accounts(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Merge accounts whose emails differ only in case or padding. Does not read `incoming`.

    The surviving account is the non-deleted one with the lowest id, or the lowest id if all are deleted.
    Duplicates are soft-deleted, and their orders and reviews are reassigned to the survivor. `outcomes`
    lists every account in a duplicate group with its order and review counts before and after the merge.
    """
    accounts = shop[ACCOUNTS.name]
    keyed_accounts = accounts.select("id", "deleted", email_key())
    survivor_id = F.min(struct(col("deleted").eqNullSafe(True), "id"))["id"].alias(
        "survivor_id"
    )
    group_members = materialize(
        lookup_join(
            keyed_accounts,
            find_duplicate_keys(keyed_accounts, ["email_key"], survivor_id),
            ["email_key"],
        )
    )
    is_survivor = col("id") == col("survivor_id")
    duplicates = group_members.filter(~is_survivor)

    replaced = {
        ACCOUNTS.name: update_from(
            accounts, duplicates.select("id", lit(True).alias("deleted"))
        )
    }
    touched = {ACCOUNTS.name: duplicates}
    ownership_dfs = []
    for spec, prefix in ((ORDERS, "orders"), (REVIEWS, "reviews")):
        child_rows = shop[spec.name].join(
            group_members.select(col("id").alias("customer_id"), "survivor_id"),
            "customer_id",
            "left",
        )
        needs_reassignment = col("customer_id") != col("survivor_id")
        replaced[spec.name] = update(
            child_rows, needs_reassignment, {"customer_id": col("survivor_id")}
        ).select(*spec.columns)
        touched[spec.name] = child_rows.filter(needs_reassignment)
        owners = stack(
            lit(2),
            "customer_id",
            lit(f"{prefix}_before"),
            "survivor_id",
            lit(f"{prefix}_after"),
        )
        ownership_dfs.append(
            child_rows.filter(present("survivor_id")).select(
                owners.alias("id", "tally")
            )
        )

    count_columns = ["orders_before", "reviews_before", "orders_after", "reviews_after"]
    counts = (
        union_all(ownership_dfs).groupBy("id").pivot("tally", count_columns).count()
    )
    account_status = group_members.select(
        "id", "survivor_id", (col("deleted") | ~is_survivor).alias("deleted")
    )
    return Change(
        account_status.join(counts, "id", "left").fillna(0, count_columns),
        replaced=replaced,
        touched=touched,
    )


def _insert(
    shop: Tables,
    spec: TableSpec,
    df: DataFrame,
    order_column: str,
    batch_time: datetime,
) -> Change:
    inserted, rejected = insert(shop, spec, df, order_column, batch_time)
    return Change(
        outcomes=inserted,
        refused=rejected,
        added={spec.name: inserted.drop(order_column)},
        added_is_materialized=True,
    )


def _stock_rejection_reason(product_exists: Column) -> Column:
    return (
        when(~product_exists, "no_product")
        .when(col("delta").isNull(), "no_delta")
        .otherwise("out_of_range")
    )
