"""Run the streaming jobs as queries over a data directory.

Each query processes the available files, stops, and returns its output table. Calling it again
with the same `target` processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowmart.sources.tables import read_table, stream_table
from flowmart.sources.workspace import make_unique_path
from flowmart.streaming import flows, shop
from flowmart.streaming.runtime import read_appended


def stream_flow_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the deduplicated flows."""
    return read_appended(
        spark, _run_on_flows(spark, data_dir, target, flows.start_flow_dedup)
    )


def stream_attack_timeline(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return flow, attack and byte totals per clock hour and category."""
    return flows.ATTACK_TIMELINE.read(
        spark, _run_on_flows(spark, data_dir, target, flows.start_attack_timeline)
    )


def stream_source_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return suspicious-source metrics for every source IP."""
    return flows.read_source_totals(
        spark, _run_on_flows(spark, data_dir, target, flows.start_source_totals)
    )


def stream_flood_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the one-minute sliding windows in which a destination received at least 15 connections."""
    return flows.FLOOD_ALERTS.read(
        spark, _run_on_flows(spark, data_dir, target, flows.start_flood_alerts)
    )


def stream_attack_replies(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    lanes: int = flows.REPLY_SALT_BUCKETS,
) -> DataFrame:
    """Return attacks where the victim connected back to the attacker within five minutes."""
    start_query = partial(flows.start_attack_replies, lanes=lanes)
    return read_appended(spark, _run_on_flows(spark, data_dir, target, start_query))


def stream_stock_levels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each product's projected stock after the requested changes."""
    target = target or make_unique_path(spark, "stream")
    requests = stream_table(spark, data_dir, "change_requests")
    catalog = read_table(spark, data_dir, "product_catalog")
    shop.start_stock_levels(requests, catalog, target).awaitTermination()
    return shop.read_stock_levels(spark, target)


def stream_order_demand(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return demand from incoming orders per hour and category."""
    target = target or make_unique_path(spark, "stream")
    orders = stream_table(spark, data_dir, "new_orders")
    lines = stream_table(spark, data_dir, "new_order_items")
    shop.start_order_demand(
        orders, lines, read_table(spark, data_dir, "product_catalog"), target
    ).awaitTermination()
    return shop.ORDER_DEMAND.read(spark, target)


def _run_on_flows(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    target = target or make_unique_path(spark, "stream")
    start_query(
        stream_table(spark, data_dir, "network_traffic"), target
    ).awaitTermination()
    return target
