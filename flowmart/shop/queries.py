"""Query entry points that run the shop's reports and checks on a data directory with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmart.shop import checks, insights, reports
from flowmart.shop.incoming import read_incoming
from flowmart.shop.schema import (
    ACCOUNTS,
    CATALOG,
    ITEMS,
    ORDERS,
    REVIEWS,
    read_shop,
    read_stored_tables,
)
from flowmart.sources.tables import read_table


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three customers with the most orders."""
    return reports.top_customers(*read_stored_tables(spark, data_dir, ACCOUNTS, ORDERS))


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with their order, customer and product details, newest first."""
    return reports.order_details(
        *read_stored_tables(spark, data_dir, ORDERS, ACCOUNTS, ITEMS, CATALOG)
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, units sold and revenue per product category."""
    return reports.category_revenue(
        *read_stored_tables(spark, data_dir, ORDERS, ITEMS, CATALOG)
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, lifetime value and last order date per customer, excluding soft-deleted accounts."""
    return reports.customer_summary(
        *read_stored_tables(spark, data_dir, ACCOUNTS, ORDERS)
    )


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of customers with no orders."""
    return reports.customers_without_orders(
        *read_stored_tables(spark, data_dir, ACCOUNTS, ORDERS)
    )


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products sorted by units sold descending."""
    return reports.product_popularity(
        *read_stored_tables(spark, data_dir, CATALOG, ITEMS)
    )


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored products whose name matches a new product request."""
    return reports.product_lookup(
        read_table(spark, data_dir, "new_products"),
        *read_stored_tables(spark, data_dir, CATALOG),
    )


def category_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock on hand and stock value per category."""
    return reports.category_stock(*read_stored_tables(spark, data_dir, CATALOG))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with a running total and month-over-month change."""
    return insights.monthly_category_revenue(
        *read_stored_tables(spark, data_dir, ORDERS, ITEMS, CATALOG)
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overall ratings, verified-purchase ratings and sales per product."""
    return insights.product_scorecard(
        *read_stored_tables(spark, data_dir, CATALOG, REVIEWS, ORDERS, ITEMS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders."""
    return insights.products_bought_together(
        *read_stored_tables(spark, data_dir, ITEMS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    return insights.cohort_retention(*read_stored_tables(spark, data_dir, ORDERS))


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active, paying customers by lifetime value."""
    return insights.customer_value_ranking(
        *read_stored_tables(spark, data_dir, ACCOUNTS, ORDERS)
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product from its 90-day sales rate."""
    return insights.stock_cover(
        *read_stored_tables(spark, data_dir, CATALOG, ORDERS, ITEMS)
    )


def sale_price_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sale prices with its catalog price."""
    return insights.sale_price_deviations(
        *read_stored_tables(spark, data_dir, CATALOG, ITEMS)
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category over a rolling 30-day window."""
    return insights.approx_rolling_buyers(
        *read_stored_tables(spark, data_dir, ORDERS, ITEMS, CATALOG)
    )


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored total cannot be reconciled with their items."""
    return checks.order_total_mismatches(
        *read_stored_tables(spark, data_dir, ORDERS, ITEMS)
    )


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose emails differ only in case or surrounding spaces."""
    return checks.duplicate_accounts(*read_stored_tables(spark, data_dir, ACCOUNTS))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that are missing a required value."""
    return checks.check_not_null(read_incoming(spark, data_dir))


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that violate a check constraint."""
    return checks.check_predicates(read_incoming(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that do not fit the target column's type."""
    return checks.check_type_bounds(read_incoming(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be duplicated if all incoming rows were inserted."""
    return checks.check_unique(
        read_shop(spark, data_dir), read_incoming(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored and incoming rows that reference a missing parent row."""
    return checks.check_foreign_keys(
        read_shop(spark, data_dir), read_incoming(spark, data_dir)
    )
