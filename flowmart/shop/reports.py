"""The standard shop reports.

Orders and items are pre-aggregated before joining to customers or products, so a hot key (a best
seller or a high-volume account) contributes a single row and does not skew the join. Stored order
totals may differ from the sum of their items; each report states which it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    desc_nulls_last,
)

from flowmart.functions.numbers import null_to_zero
from flowmart.operators.relational import top_k
from flowmart.shop.schema import CATEGORIES
from flowmart.sources.tables import literal_table


def line_total() -> Column:
    """Return an item's quantity times the price paid, or null if either is null."""
    return col("quantity") * col("price")


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Compute `order_count`, `lifetime_value` and `last_order_date` for each account `id` with orders."""
    return orders.groupBy(col("customer_id").alias("id")).agg(
        count("*").alias("order_count"),
        F.sum("total_amount").alias("lifetime_value"),
        F.max("order_date").alias("last_order_date"),
    )


def units_sold(items: DataFrame) -> DataFrame:
    """Compute `total_sold` for each product `id` with order items."""
    return items.groupBy(col("product_id").alias("id")).agg(
        F.sum("quantity").alias("total_sold")
    )


def compute_category_sales(
    orders: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate `units` and `revenue` by order and `category`, then join the order's columns."""
    return (
        items.join(
            catalog.select(col("id").alias("product_id"), "category"), "product_id"
        )
        # Each product appears at most once per order. The aggregation and the join reuse one shuffle on order_id.
        .repartition("order_id")
        .groupBy(col("order_id").alias("id"), "category")
        .agg(F.sum("quantity").alias("units"), F.sum(line_total()).alias("revenue"))
        .join(orders, "id")
    )


def top_customers(
    accounts: DataFrame, orders: DataFrame, k: int | None = 3
) -> DataFrame:
    """Return the top `k` customers by order count with their summed order totals, including soft-deleted accounts."""
    report = accounts.join(compute_customer_totals(orders), "id").select(
        "name",
        "id",
        col("order_count").alias("total_orders"),
        col("lifetime_value").alias("total_spent"),
    )
    return top_k(report, "total_orders", ["id"], k)


def order_details(
    orders: DataFrame, accounts: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join each item to its order, customer and product, sorted by order date descending, nulls first."""
    customers = accounts.select(
        col("id").alias("customer_id"), col("name").alias("customer_name"), "email"
    )
    products = catalog.select(
        col("id").alias("product_id"), col("name").alias("product_name")
    )
    return (
        items.join(products, "product_id")
        .join(
            orders.withColumnRenamed("id", "order_id").join(customers, "customer_id"),
            "order_id",
        )
        .orderBy(desc_nulls_first("order_date"), "order_id", "product_id")
        .select(
            "order_id",
            "order_date",
            "customer_name",
            "email",
            "product_name",
            "quantity",
            "price",
        )
        .withColumn("line_total", line_total())
    )


def category_revenue(
    orders: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute order count, units and item revenue per category. An order counts once in each of its categories."""
    sales = compute_category_sales(orders, items, catalog)
    report = sales.groupBy("category").agg(
        count("*").alias("order_count"),
        F.sum("units").alias("total_items_sold"),
        F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"),
    )
    return top_k(report, "total_revenue", ["category"], None)


def customer_summary(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count, summed order totals and last order date per account, unless `deleted` is true or null."""
    return (
        accounts.filter(~col("deleted"))
        .join(compute_customer_totals(orders), "id", "left")
        .orderBy(desc_nulls_last("lifetime_value"), "id")
        .select(
            "name",
            "email",
            null_to_zero("order_count").alias("order_count"),
            "lifetime_value",
            "last_order_date",
        )
    )


def customers_without_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the name of each account with no orders. Names are not deduplicated."""
    buyer_ids = orders.select(col("customer_id").alias("id")).distinct()
    return accounts.join(buyer_ids, "id", "left_anti").select("name")


def product_popularity(catalog: DataFrame, items: DataFrame) -> DataFrame:
    """Return all products sorted by units sold descending. Unsold products come last with a null `total_sold`."""
    return (
        catalog.join(units_sold(items), "id", "left")
        .orderBy(desc_nulls_last("total_sold"), desc("price"), "id")
        .select("name", "category", "price", "total_sold")
    )


def product_lookup(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the id and stock of every product whose name exactly matches a requested name."""
    requested_names = requests.select("request_id", "name").distinct()
    return requested_names.join(catalog, "name").select(
        "request_id", "id", "name", "stock_quantity"
    )


def category_stock(catalog: DataFrame) -> DataFrame:
    """Summarize stock on hand per category, including categories with no products."""
    stock = col("stock_quantity")
    metrics = {
        "products": count("*"),
        "sold_out": count_if(stock == 0),
        "units_in_stock": F.sum(stock),
        "stock_value": F.sum(stock * col("price")),
    }
    totals = catalog.groupBy("category").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    categories = literal_table(
        catalog.sparkSession, [(name,) for name in CATEGORIES], "category string"
    )
    return categories.join(totals, "category", "left").withColumns(
        {name: null_to_zero(name) for name in metrics}
    )
