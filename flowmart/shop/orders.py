"""Atomic order placement: each request inserts its order and items and decrements stock, or changes nothing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from flowmart.functions.logic import present
from flowmart.functions.numbers import null_to_zero
from flowmart.operators.allocation import refused_requests
from flowmart.operators.changes import conform_to_schema, update, with_defaults
from flowmart.operators.constraints import validate_rows
from flowmart.operators.relational import lookup_join
from flowmart.shop.incoming import new_orders, deduplicate_incoming
from flowmart.shop.schema import CATALOG, ITEMS, ORDERS
from flowmart.shop.writes import Change
from flowmart.sources.tables import Tables
from flowmart.sources.workspace import materialize


def place_orders(shop: Tables, incoming: Tables, batch_time: datetime) -> Change:
    """Place the incoming orders, with the same result as processing them sequentially in submission order.

    A request's `status` is the first match among 'invalid' (the request or one of its lines violates a
    constraint), 'duplicate' (its order id is already stored or was placed earlier in the batch),
    'no_stock' and 'placed'.
    """
    lines = materialize(
        validate_rows(deduplicate_incoming(incoming, "new_order_items"), ITEMS, shop)
    )
    requests = materialize(_validate_requests(shop, new_orders(incoming), lines))
    rejected_requests = refused_requests(
        _build_resource_claims(
            requests.filter(col("status").isNull()), lines, shop[CATALOG.name]
        )
    )
    finalized = materialize(
        with_defaults(
            _finalize_status(requests, rejected_requests),
            ORDERS,
            batch_time,
            for_null=["id"],
        )
    )

    is_placed = col("status") == "placed"
    order_ids = finalized.filter(is_placed).select(
        "request_id", col("id").alias("order_id")
    )
    items = materialize(conform_to_schema(lines.join(order_ids, "request_id"), ITEMS))
    return Change(
        outcomes=finalized.select(
            "request_id",
            "status",
            null_to_zero(when(is_placed, col("lines"))).alias("items_added"),
            null_to_zero(when(is_placed, col("units"))).alias("units_taken"),
        ),
        refused=finalized.filter(~is_placed).select(
            "request_id", coalesce("reason", "status")
        ),
        added={
            ORDERS.name: conform_to_schema(finalized.filter(is_placed), ORDERS),
            ITEMS.name: items,
        },
        replaced={CATALOG.name: _decrement_stock(shop[CATALOG.name], items)},
        touched={CATALOG.name: items.select(col("product_id").alias("id")).distinct()},
        added_is_materialized=True,
    )


def _validate_requests(
    shop: Tables, requests: DataFrame, lines: DataFrame
) -> DataFrame:
    """Validate requests and add `lines` and `units` totals. `status` stays null if it depends on other requests."""
    line_totals = (
        lines.groupBy("request_id", "product_id", "reason")
        .agg(
            count("*").alias("lines"),
            F.sum(col("quantity").try_cast("int")).alias("units"),
        )
        .groupBy("request_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.min(
                coalesce("reason", when(col("lines") > 1, "product_id: repeated"))
            ).alias("line_reason"),
        )
    )
    reason = coalesce("reason", "line_reason")
    status = when(reason.isNotNull(), "invalid").when(col("stored"), "duplicate")
    requests = requests.withColumn("id", lower("id")).join(
        line_totals, "request_id", "left"
    )
    return (
        validate_rows(requests, ORDERS, shop, filled_later=["id"])
        .join(shop[ORDERS.name].select("id", lit(True).alias("stored")), "id", "left")
        .withColumns({"reason": reason, "status": status})
        .drop("line_reason", "stored")
    )


def _build_resource_claims(
    requests: DataFrame, lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build each valid request's claims on product stock and on its order id, a resource with capacity 1."""
    request_col = col("request_id").alias("request")
    stock_claims = (
        lines.filter(present("quantity"))
        .join(requests, "request_id", "left_semi")
        .join(
            catalog.select(col("id").alias("product_id"), "stock_quantity"),
            "product_id",
        )
        .select(
            request_col,
            col("product_id").cast("string").alias("resource"),
            col("quantity").alias("amount"),
            col("stock_quantity").alias("available"),
        )
    )
    order_id_claims = requests.filter(present("id")).select(
        request_col,
        col("id").alias("resource"),
        lit(1).alias("amount"),
        lit(1).alias("available"),
    )
    return stock_claims.unionByName(order_id_claims)


def _finalize_status(requests: DataFrame, rejected_requests: DataFrame) -> DataFrame:
    """Set the final `status`. A rejected request is a duplicate if an earlier one was placed with its order id."""
    rejection_flags = rejected_requests.select(
        col("request").alias("request_id"), lit("no_stock").alias("shortage")
    )
    with_status = requests.join(rejection_flags, "request_id", "left").withColumn(
        "status", coalesce("status", "shortage", lit("placed"))
    )
    placed_orders = with_status.filter((col("status") == "placed") & present("id"))
    placed_orders = placed_orders.select("id", col("request_id").alias("holder"))
    is_duplicate = present("shortage") & (col("holder") < col("request_id"))
    finalized = update(
        lookup_join(with_status, placed_orders, ["id"], "left"),
        is_duplicate,
        {"status": lit("duplicate")},
    )
    return finalized.drop("shortage", "holder")


def _decrement_stock(catalog: DataFrame, items: DataFrame) -> DataFrame:
    ordered_units = items.groupBy(col("product_id").alias("id")).agg(
        F.sum("quantity").alias("taken")
    )
    assignments = {"stock_quantity": col("stock_quantity") - col("taken")}
    return update(
        catalog.join(ordered_units, "id", "left"), present("taken"), assignments
    ).drop("taken")
