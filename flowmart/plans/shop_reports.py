"""Write all standard shop reports from a single snapshot of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from flowmart.operators.relational import union_all
from flowmart.shop import reports
from flowmart.shop.schema import ACCOUNTS, CATALOG, ITEMS, ORDERS
from flowmart.sources.store import Snapshot, open_store
from flowmart.sources.tables import Tables

# The column summed to compute each report's control total.
CONTROL_COLUMNS = {
    "top_customers": "total_spent",
    "order_details": "line_total",
    "category_revenue": "total_revenue",
    "customer_summary": "lifetime_value",
    "customers_without_orders": None,
    "product_popularity": "total_sold",
}


def write_shop_reports(
    spark: SparkSession, shop: Tables, output_folder: str
) -> Snapshot:
    """Publish the six reports atomically, replacing any previous or partial output."""
    catalog, accounts, orders, items = (
        shop[spec.name] for spec in (CATALOG, ACCOUNTS, ORDERS, ITEMS)
    )
    return open_store(spark, output_folder).publish(
        {
            "top_customers": reports.top_customers(accounts, orders),
            "order_details": reports.order_details(orders, accounts, items, catalog),
            "category_revenue": reports.category_revenue(orders, items, catalog),
            "customer_summary": reports.customer_summary(accounts, orders),
            "customers_without_orders": reports.customers_without_orders(
                accounts, orders
            ),
            "product_popularity": reports.product_popularity(catalog, items),
        }
    )


def compute_report_totals(snapshot: Snapshot) -> DataFrame:
    """Read back each published report and return its row count and control total."""
    return union_all(
        snapshot.read(report).agg(
            lit(report).alias("report"),
            count("*").alias("row_count"),
            (F.sum(column) if column else lit(None))
            .cast("decimal(38,2)")
            .alias("control_total"),
        )
        for report, column in CONTROL_COLUMNS.items()
    )
