"""Incoming writes that have not yet been applied to the shop tables.

Rows are unvalidated and may be delivered more than once. The first column of each table increases in
submission order and serves as the deduplication key.
"""

from __future__ import annotations

from collections import ChainMap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from flowmart.operators.relational import lookup_join
from flowmart.sources.tables import TableFolder, Tables

INCOMING_TABLES = (
    "new_products",
    "new_accounts",
    "new_orders",
    "new_order_items",
    "change_requests",
)


class StageInput(NamedTuple):
    """The requests a stage processes: rows of `table` matching the SQL `condition`, tracked under `queue`."""

    queue: str
    table: str
    condition: str = "true"

    def request_ids(self, incoming: Tables) -> DataFrame:
        """Return the distinct `request_id` values of the matching requests."""
        return (
            incoming[self.table].filter(self.condition).select("request_id").distinct()
        )

    def without(self, incoming: Tables, processed_ids: DataFrame) -> Tables:
        """Return the incoming tables, excluding the requests in `processed_ids` and any of their order lines."""
        table_names = (
            ("new_orders", "new_order_items")
            if self.table == "new_orders"
            else (self.table,)
        )
        unprocessed = {
            name: incoming[name]
            .join(processed_ids, "request_id", "left_anti")
            .select(incoming[name].columns)
            for name in table_names
        }
        return ChainMap(unprocessed, incoming)


def read_incoming(spark: SparkSession, data_dir: str) -> Tables:
    """Return the five incoming tables in `data_dir`, keyed by name."""
    return TableFolder(spark, data_dir, INCOMING_TABLES)


def deduplicate_incoming(incoming: Tables, table_name: str) -> DataFrame:
    """Deduplicate an incoming table on its first column."""
    df = incoming[table_name]
    return df.dropDuplicates(df.columns[:1])


def get_requests_by_kind(incoming: Tables, kind: str, *columns: str) -> DataFrame:
    """Return distinct rows of `request_id` and `columns` for change requests that match `kind` exactly."""
    return (
        incoming["change_requests"]
        .filter(col("kind") == kind)
        .select("request_id", *columns)
        .distinct()
    )


def get_new_reviews(incoming: Tables) -> DataFrame:
    """Return the reviews submitted through `add_review` change requests."""
    return get_requests_by_kind(
        incoming, "add_review", "product_id", "customer_id", "review", "rank"
    )


def new_orders(incoming: Tables) -> DataFrame:
    """Return distinct order requests using the stored table's column names. `id` is null if not provided."""
    orders = incoming["new_orders"].select(
        "request_id", col("order_id").alias("id"), "customer_id", "total_amount"
    )
    return orders.distinct()


def get_lines_with_order_id(incoming: Tables) -> DataFrame:
    """Return order lines with their request's lowercased `order_id`, which is null if the request or id is missing."""
    order_ids = (
        incoming["new_orders"]
        .select("request_id", lower("order_id").alias("order_id"))
        .distinct()
    )
    return lookup_join(
        deduplicate_incoming(incoming, "new_order_items"),
        order_ids,
        ["request_id"],
        "left",
    ).drop("request_id")
