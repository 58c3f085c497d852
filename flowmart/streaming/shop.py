"""Streaming jobs over shop requests. Results do not depend on arrival order, batch sizes or restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from flowmart.functions.lanes import explode_salts, hash_salt
from flowmart.functions.logic import present
from flowmart.functions.numbers import INT_MAX, total
from flowmart.functions.times import HOUR, period_start
from flowmart.shop.reports import line_total
from flowmart.sources.files import pin_settings
from flowmart.streaming.runtime import UpsertTable

STOCK_LEVELS = UpsertTable(
    ("product_id",),
    {
        "stock_quantity": F.max,
        "changes": F.sum,
        "net_delta": F.sum,
        "last_sent_at": F.max,
    },
)
ORDER_DEMAND = UpsertTable(
    ("hour_start", "category"), {"line_count": F.sum, "units": F.sum, "amount": F.sum}
)


def start_stock_levels(
    requests: DataFrame, catalog: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a running total of requested stock adjustments for each product in the static `catalog`."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        deltas_df = batch_df.groupBy("product_id").agg(
            count("*").alias("changes"),
            F.sum("delta").alias("net_delta"),
            F.max("sent_at").alias("last_sent_at"),
        )
        return deltas_df.join(
            catalog.select(col("id").alias("product_id"), "stock_quantity"),
            "product_id",
        )

    changes_df = requests.filter(
        (col("kind") == "adjust_stock") & present("product_id", "delta")
    )
    changes_df = changes_df.select(
        "request_id", "product_id", "delta", "sent_at"
    ).dropDuplicates(["request_id"])
    return STOCK_LEVELS.feed(changes_df, target, every, aggregate_batch)


def read_stock_levels(spark: SparkSession, target: str) -> DataFrame:
    """Read each adjusted product's projected stock, assuming no change is rejected, and flag negative stock."""
    projected = col("stock_quantity") + col("net_delta")
    return STOCK_LEVELS.read(spark, target).select(
        "product_id",
        "changes",
        projected.alias("projected_stock"),
        (projected < 0).alias("overdrawn"),
        "last_sent_at",
    )


def start_order_demand(
    orders: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    target: str,
    every: str | None = None,
    lanes: int = 8,
) -> StreamingQuery:
    """Upsert line count, units and amount into `ORDER_DEMAND` per `sent_at` hour and static `catalog` category.

    An order may arrive before or after its lines. Stream-stream joins do not handle skew automatically,
    so order lines are salted into `lanes` buckets and each order is replicated to every bucket.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("hour_start", col("product_id").alias("id"))
            .agg(
                count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                total(line_total()).alias("amount"),
            )
            .join(catalog.select("id", "category"), "id")
            .groupBy("hour_start", "category")
            .agg(*(F.sum(name).alias(name) for name in ORDER_DEMAND.merges))
        )

    order_hours_df = orders.filter(present("sent_at")).select(
        "request_id", period_start(unix_seconds("sent_at"), HOUR).alias("hour_start")
    )
    order_hours_df = order_hours_df.dropDuplicates(["request_id"]).withColumn(
        "lane", explode_salts(lanes)
    )
    valid_lines_df = lines.filter(
        present("product_id") & col("quantity").between(1, INT_MAX)
    ).dropDuplicates(["line_id"])
    valid_lines_df = valid_lines_df.withColumn(
        "lane", hash_salt("line_id", lanes)
    ).drop("line_id")
    pin_settings(orders.sparkSession, target, lanes=lanes)
    return ORDER_DEMAND.feed(
        valid_lines_df.join(order_hours_df, ["request_id", "lane"]),
        target,
        every,
        aggregate_batch,
    )
