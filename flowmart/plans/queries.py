"""The shop's write jobs, exposed as queries over a data folder.

Each job publishes to `target` (by default, a unique path in the shared folder) and reads its result from there.
Catalog names also default to unique generated names. The data folder is never modified.
Each request is processed once per target. A rerun returns the results for any new requests, or the previous
result if there are none.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowmart.operators.constraints import TableSpec
from flowmart.plans.flow_export import export_flows, read_export
from flowmart.plans.shop_changes import (
    apply_batch,
    build_change_feed,
    compute_control_totals,
    read_current_state,
)
from flowmart.plans.shop_lifecycle import run_lifecycle
from flowmart.plans.shop_load import compute_load_counts, load_shop
from flowmart.plans.shop_reports import compute_report_totals, write_shop_reports
from flowmart.shop import orders, writes
from flowmart.shop.incoming import read_incoming
from flowmart.shop.schema import ACCOUNTS, CATALOG, ITEMS, REVIEWS, read_shop
from flowmart.sources.catalog import register_snapshot_view
from flowmart.sources.store import Snapshot
from flowmart.sources.tables import read_flows
from flowmart.sources.workspace import make_unique_path, make_unique_name

# Default batch timestamp for these queries.
BATCH_TIME = datetime(2025, 1, 8, tzinfo=timezone.utc)


def shop_tables_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Load the shop into catalog tables twice and return the loaded and rejected row counts."""
    shop = read_shop(spark, data_dir)
    location = target or make_unique_path(spark, "shop")
    prefix = f"{make_unique_name('shop')}_" if prefix is None else prefix
    load_shop(spark, shop, location, prefix)
    return compute_load_counts(load_shop(spark, shop, location, prefix))


def shop_changes_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Apply the full batch of incoming writes and return each table's row counts and control total."""
    shop = read_shop(spark, data_dir)
    store = apply_batch(
        spark,
        shop,
        read_incoming(spark, data_dir),
        batch_time,
        target or make_unique_path(spark, "shop"),
    )
    return compute_control_totals(shop, read_current_state(store, shop))


def shop_reports_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the six shop reports and return each report's row count and control total."""
    output_folder = target or make_unique_path(spark, "shop_reports")
    return compute_report_totals(
        write_shop_reports(spark, read_shop(spark, data_dir), output_folder)
    )


def shop_lifecycle_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
    prefix: str | None = None,
) -> DataFrame:
    """Load the shop, apply the incoming writes and write the reports, all against the same catalog tables."""
    prefix = f"{make_unique_name('shop')}_" if prefix is None else prefix
    shop = read_shop(spark, data_dir)
    incoming = read_incoming(spark, data_dir)
    return run_lifecycle(
        spark,
        shop,
        incoming,
        batch_time,
        target or make_unique_path(spark, "shop"),
        prefix,
    )


def flow_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the flows as CSV files for database import and read them back."""
    output_folder = target or make_unique_path(spark, "export")
    export_flows(read_flows(spark, data_dir), output_folder)
    return read_export(spark, output_folder)


def merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge accounts by email, ignoring case and surrounding whitespace, and report each one's orders and reviews."""
    return _run_stage_for_outcomes(
        spark, data_dir, target, BATCH_TIME, writes.merge_accounts
    )


def place_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Place the incoming orders and return each request's status with its allocated items and units."""
    return _run_stage_for_outcomes(
        spark, data_dir, target, batch_time, orders.place_orders
    )


def insert_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert products and return the updated product catalog, with the source `request_id` on each new row."""
    return _run_insert_stage(
        spark, data_dir, target, batch_time, writes.insert_products, CATALOG
    )


def insert_accounts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert accounts and return the updated table, with the source `request_id` on each new row."""
    return _run_insert_stage(
        spark, data_dir, target, batch_time, writes.insert_accounts, ACCOUNTS
    )


def insert_reviews(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert reviews and return the updated table, with the source `request_id` on each new row."""
    return _run_insert_stage(
        spark, data_dir, target, batch_time, writes.insert_reviews, REVIEWS
    )


def insert_order_items(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert order items and return the updated table, with the source `line_id` on each new row."""
    return _run_insert_stage(
        spark, data_dir, target, batch_time, writes.insert_order_items, ITEMS
    )


def insert_orders_returning(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Insert the orders submitted without an id and return them with their generated ids."""
    inserted_df = _run_stage_for_outcomes(
        spark, data_dir, target, batch_time, writes.insert_orders_returning
    )
    return inserted_df.select(
        "request_id",
        col("id").alias("order_id"),
        "customer_id",
        "order_date",
        "total_amount",
    )


def soft_delete(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
    table: str | None = None,
) -> DataFrame:
    """Soft-delete the requested accounts and read the updated table through a catalog view."""
    store = _apply_stages(spark, data_dir, target, batch_time, writes.soft_delete)
    return register_snapshot_view(
        store,
        ACCOUNTS.name,
        table or f"{make_unique_name('shop')}_{ACCOUNTS.qualified_name}",
    )


def adjust_stock(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Apply one net stock change per product and return each product's stock before and after."""
    return _run_stage_for_outcomes(
        spark, data_dir, target, batch_time, writes.adjust_stock
    )


def stock_changes_in_order(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Apply the stock changes sequentially and return each change's outcome and resulting stock."""
    return _run_stage_for_outcomes(
        spark, data_dir, target, batch_time, writes.stock_changes_in_order
    )


def delete_cascade(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Delete the requested products and accounts and return the outcomes for them and their reviews."""
    return _run_stage_for_outcomes(
        spark, data_dir, target, batch_time, writes.delete_cascade
    )


def change_request_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Apply all change request types and return a change feed of inserted, updated and deleted rows."""
    stages = (
        writes.insert_reviews,
        writes.soft_delete,
        writes.adjust_stock,
        writes.delete_cascade,
    )
    store = _apply_stages(spark, data_dir, target, batch_time, *stages)
    before = read_shop(spark, data_dir)
    logs_by_table = {
        CATALOG.name: store.read("adjust_stock").filter(col("net_delta") != 0),
        ACCOUNTS.name: store.read("soft_delete"),
        REVIEWS.name: store.read("insert_reviews"),
    }
    deletes_df = store.read("delete_cascade")
    changed_keys = {
        name: log_df.select("id").union(
            deletes_df.filter(col("table_name") == name).select("id")
        )
        for name, log_df in logs_by_table.items()
    }
    return build_change_feed(before, read_current_state(store, before), changed_keys)


def _apply_stages(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    batch_time: datetime,
    *stages: writes.Stage,
) -> Snapshot:
    shop = read_shop(spark, data_dir)
    incoming = read_incoming(spark, data_dir)
    return apply_batch(
        spark,
        shop,
        incoming,
        batch_time,
        target or make_unique_path(spark, "shop"),
        stages,
        audit=False,
    )


def _read_stage_log(store: Snapshot, stage: writes.Stage) -> DataFrame:
    return store.read_last_part(stage.__name__).drop("batch_time")


def _run_stage_for_outcomes(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    batch_time: datetime,
    stage: writes.Stage,
) -> DataFrame:
    return _read_stage_log(
        _apply_stages(spark, data_dir, target, batch_time, stage), stage
    )


def _run_insert_stage(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    batch_time: datetime,
    stage: writes.Stage,
    spec: TableSpec,
) -> DataFrame:
    """Apply the stage and union the table from before its last write with the inserted rows and their source ids."""
    store = _apply_stages(spark, data_dir, target, batch_time, stage)
    previous_state = read_current_state(
        store.before_last_write(stage.__name__), read_shop(spark, data_dir)
    )
    return previous_state[spec.name].unionByName(
        _read_stage_log(store, stage), allowMissingColumns=True
    )
