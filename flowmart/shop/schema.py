"""Schemas and constraints for the five stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, uuid

from flowmart.functions.times import instant, wall_clock
from flowmart.operators.constraints import ForeignKey, TableSpec
from flowmart.sources.tables import (
    QUALIFIED_NAMES,
    TABLE_COLUMNS,
    TableFolder,
    Tables,
    read_table,
)

# Allowed product categories.
CATEGORIES = ("coffee", "mug", "t-shirt")

CATALOG = TableSpec(
    name="product_catalog",
    qualified_name=QUALIFIED_NAMES["product_catalog"],
    columns=TABLE_COLUMNS["product_catalog"],
    serial=True,
    required=("name", "description", "category", "price", "stock_quantity"),
    checks={
        "category": lambda category: category.isin(*CATEGORIES),
        "price": lambda price: price > 0,
        "stock_quantity": lambda stock: stock >= 0,
    },
    max_lengths={"name": 100},
    defaults={"stock_quantity": lambda _: lit(0)},
)

ACCOUNTS = TableSpec(
    name="customer_accounts",
    qualified_name=QUALIFIED_NAMES["customer_accounts"],
    columns=TABLE_COLUMNS["customer_accounts"],
    serial=True,
    unique=(("email",),),
    required=("name", "email", "passwd_hash"),
    defaults={"created_at": wall_clock, "deleted": lambda _: lit(False)},
)

REVIEWS = TableSpec(
    name="product_reviews",
    qualified_name=QUALIFIED_NAMES["product_reviews"],
    columns=TABLE_COLUMNS["product_reviews"],
    serial=True,
    required=("product_id", "customer_id", "review", "rank"),
    checks={"rank": lambda rank: rank.between(1, 5)},
    foreign_keys=(
        ForeignKey("product_id", CATALOG.name, cascades=True),
        ForeignKey("customer_id", ACCOUNTS.name, cascades=True),
    ),
)

ORDERS = TableSpec(
    name="shop_orders",
    qualified_name=QUALIFIED_NAMES["shop_orders"],
    columns=TABLE_COLUMNS["shop_orders"],
    uuids=("id",),
    defaults={"id": lambda _: uuid(), "order_date": instant},
    foreign_keys=(ForeignKey("customer_id", ACCOUNTS.name),),
)

ITEMS = TableSpec(
    name="order_items",
    qualified_name=QUALIFIED_NAMES["order_items"],
    columns=TABLE_COLUMNS["order_items"],
    primary_key=("order_id", "product_id"),
    checks={"quantity": lambda quantity: quantity > 0},
    foreign_keys=(
        ForeignKey("order_id", ORDERS.name),
        ForeignKey("product_id", CATALOG.name),
    ),
)

# In foreign key dependency order: parent tables come before their children.
TABLE_SPECS = (CATALOG, ACCOUNTS, REVIEWS, ORDERS, ITEMS)


def read_shop(spark: SparkSession, data_dir: str) -> Tables:
    """Return the five stored tables in `data_dir`, keyed by name."""
    return TableFolder(spark, data_dir, (spec.name for spec in TABLE_SPECS))


def read_stored_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the stored tables for `specs` from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, spec.name) for spec in specs]
