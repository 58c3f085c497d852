"""Short, common queries over the shop tables in a data directory. They also serve as templates for new queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    trim,
    when,
)

from flowmart.functions.logic import present
from flowmart.functions.numbers import percent
from flowmart.operators.relational import top_k
from flowmart.shop.incoming import read_incoming, get_requests_by_kind
from flowmart.shop.reports import compute_customer_totals, line_total
from flowmart.shop.schema import (
    ACCOUNTS,
    CATALOG,
    ITEMS,
    ORDERS,
    REVIEWS,
    read_stored_tables,
)
from flowmart.sources.tables import literal_table, read_table

RANK_NAMES = ((1, "poor"), (2, "weak"), (3, "fair"), (4, "good"), (5, "excellent"))


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and name of every account."""
    accounts = read_table(spark, data_dir, ACCOUNTS.name)
    return accounts.select(
        col("id").alias("customer_id"), col("name").alias("customer_name")
    )


def newest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts sorted by creation time descending, nulls last."""
    accounts = read_table(spark, data_dir, ACCOUNTS.name)
    return accounts.select("id", "name", "created_at").orderBy(
        desc_nulls_last("created_at"), "id"
    )


def untidy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active accounts with a null creation time or leading or trailing spaces in their email."""
    has_quality_issue = col("created_at").isNull() | (col("email") != trim("email"))
    accounts = read_table(spark, data_dir, ACCOUNTS.name)
    return accounts.filter(~col("deleted") & has_quality_issue).select(
        "id", "email", "created_at"
    )


def repeat_customers(
    spark: SparkSession, data_dir: str, orders_over: int = 5
) -> DataFrame:
    """Return customers with more than `orders_over` orders."""
    totals = compute_customer_totals(
        read_table(spark, data_dir, ORDERS.name).filter(present("customer_id"))
    )
    return totals.filter(col("order_count") > orders_over).select("id", "order_count")


def mean_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean order total, rounded to two decimals and to the nearest integer."""
    mean_total = F.sum("total_amount") / count("*")
    orders = read_table(spark, data_dir, ORDERS.name).filter(
        present("customer_id", "total_amount")
    )
    return orders.groupBy("customer_id").agg(
        F.round(mean_total, 2).cast("decimal(10,2)").alias("mean_total"),
        F.round(mean_total).cast("bigint").alias("whole_total"),
    )


def guest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a total but no customer."""
    orders = read_table(spark, data_dir, ORDERS.name)
    return orders.filter(col("customer_id").isNull() & present("total_amount")).drop(
        "customer_id"
    )


def largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` orders by stored total."""
    return top_k(
        read_table(spark, data_dir, ORDERS.name).filter(present("total_amount")),
        "total_amount",
        ["id"],
        k,
    )


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a customer, with the customer's name and email."""
    orders, accounts = read_stored_tables(spark, data_dir, ORDERS, ACCOUNTS)
    customers = accounts.select(col("id").alias("customer_id"), "name", "email")
    return orders.join(customers, "customer_id").select(
        "id", "order_date", "total_amount", "name", "email"
    )


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum item quantities and line totals per order."""
    by_order = read_table(spark, data_dir, ITEMS.name).groupBy("order_id")
    return by_order.agg(
        F.sum("quantity").alias("units"), F.sum(line_total()).alias("amount")
    )


def item_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's line total and its discount relative to the current catalog price."""
    items, catalog = read_stored_tables(spark, data_dir, ITEMS, CATALOG)
    list_prices = catalog.select(
        col("id").alias("product_id"), col("price").alias("list_price")
    )
    discount = col("quantity") * (col("list_price") - col("price"))
    return items.join(list_prices, "product_id").select(
        "order_id",
        "product_id",
        line_total().alias("line_total"),
        discount.alias("discount"),
    )


def item_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items, non-null quantities and non-null prices for each sold product."""
    by_product = read_table(spark, data_dir, ITEMS.name).groupBy("product_id")
    return by_product.agg(
        count("*").alias("items"),
        count("quantity").alias("with_quantity"),
        count("price").alias("with_price"),
    )


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog sorted by category, then by price descending."""
    catalog = read_table(spark, data_dir, CATALOG.name)
    return catalog.select("category", "id", "name", "price").orderBy(
        "category", desc("price"), "id"
    )


def stock_status(spark: SparkSession, data_dir: str, low_below: int = 10) -> DataFrame:
    """Classify each product as sold out, low or in stock."""
    stock = col("stock_quantity")
    status = (
        when(stock == 0, "sold_out")
        .when(stock < low_below, "low")
        .otherwise("in_stock")
    )
    return read_table(spark, data_dir, CATALOG.name).select(
        "id", stock, status.alias("status")
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item revenue per sold product. Grouping by id keeps products with the same name separate."""
    catalog, items = read_stored_tables(spark, data_dir, CATALOG, ITEMS)
    revenue = items.groupBy(col("product_id").alias("id")).agg(
        F.sum(line_total()).alias("revenue")
    )
    return catalog.select("id", "name", "category").join(revenue, "id")


def unreviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no reviews."""
    catalog, reviews = read_stored_tables(spark, data_dir, CATALOG, REVIEWS)
    reviewed_ids = reviews.select(col("product_id").alias("id")).distinct()
    return catalog.join(reviewed_ids, "id", "left_anti").select("id", "name")


def products_with_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by product and rank. An unreviewed product gets one row with a null rank and count."""
    catalog, reviews = read_stored_tables(spark, data_dir, CATALOG, REVIEWS)
    rank_counts = reviews.groupBy(col("product_id").alias("id"), "rank").agg(
        count("*").alias("reviews")
    )
    return catalog.select("id", "name").join(rank_counts, "id", "left")


def review_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its product name and customer name."""
    reviews, catalog, accounts = read_stored_tables(
        spark, data_dir, REVIEWS, CATALOG, ACCOUNTS
    )
    return (
        reviews.join(
            catalog.select("id", "name").toDF("product_id", "product_name"),
            "product_id",
        )
        .join(
            accounts.select("id", "name").toDF("customer_id", "customer_name"),
            "customer_id",
        )
        .select("id", "product_name", "customer_name", "rank", "review")
    )


def critical_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a rank of 1 or 2."""
    return read_table(spark, data_dir, REVIEWS.name).filter(col("rank").between(1, 2))


def five_star_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of five-star reviews for each reviewed product."""
    by_product = read_table(spark, data_dir, REVIEWS.name).groupBy("product_id")
    return by_product.agg(
        percent(count_if(col("rank") == 5), count("*")).alias("percentage")
    )


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews for each of the five ranks, including ranks with no reviews."""
    counts = (
        read_table(spark, data_dir, REVIEWS.name)
        .groupBy("rank")
        .agg(count("*").alias("reviews"))
    )
    return (
        literal_table(spark, RANK_NAMES, "rank smallint, meaning string")
        .join(counts, "rank", "left")
        .fillna(0)
    )


def stock_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stock on hand by product id for each stock adjustment request, before any is applied."""
    requests = get_requests_by_kind(
        read_incoming(spark, data_dir), "adjust_stock", "product_id"
    )
    stock = read_table(spark, data_dir, CATALOG.name).select(
        col("id").alias("product_id"), "stock_quantity"
    )
    return requests.join(stock, "product_id").select(
        "request_id", "product_id", "stock_quantity"
    )
