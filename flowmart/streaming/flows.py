"""Streaming jobs over network flows. Results do not depend on arrival order, batch sizes or restarts.

This guarantee requires unbounded state. Stateful jobs accept `max_lateness` to set a watermark instead:
state older than that relative to the latest `stime` is evicted, and flows arriving that late may be dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    sha2,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from flowmart.functions.flows import attack_count, category, is_attack
from flowmart.functions.lanes import explode_salts, hash_salt
from flowmart.functions.logic import present
from flowmart.functions.numbers import total
from flowmart.functions.text import join_sorted
from flowmart.functions.times import HOUR, period_start
from flowmart.network.cleaning import clean_lines
from flowmart.sources.files import pin_settings
from flowmart.sources.tables import FLOW_COLUMNS
from flowmart.streaming.runtime import (
    UpsertTable,
    append_to_table,
    deduplicate_stream,
    latest,
    read_appended,
)

REPLY_SALT_BUCKETS = 3


def _set_union(name: str) -> Column:
    return array_distinct(flatten(collect_list(name)))


ATTACK_TIMELINE = UpsertTable(
    ("hour_start", "attack_cat"),
    {"flows": latest, "attacks": latest, "bytes_sent": latest},
)
FLOOD_ALERTS = UpsertTable(
    ("dstip", "window_start"),
    {"flows": latest, "sources": latest, "bytes_sent": latest},
)
SOURCE_TOTALS = UpsertTable(
    ("srcip",),
    {
        "total_connections": F.sum,
        "attack_connections": F.sum,
        "total_bytes_sent": F.sum,
        "first_stime": F.min,
        "last_stime": F.max,
        "attack_types": _set_union,
    },
)


def start_flow_ingest(
    lines: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Clean capture lines as they arrive. Invalid lines are quarantined; the rest of the file still loads.

    Clean and quarantined rows are two partitions of one table, so each line is parsed and committed once.
    """
    outcome = when(present("reason"), "quarantined").otherwise("clean")
    return append_to_table(
        clean_lines(lines).withColumn("outcome", outcome), target, every, ["outcome"]
    )


def read_ingested_flows(spark: SparkSession, target: str) -> DataFrame:
    """Read the clean flows written by `start_flow_ingest`."""
    return (
        read_appended(spark, target)
        .filter(col("outcome") == "clean")
        .select("file_name", *FLOW_COLUMNS)
    )


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Read the lines quarantined by `start_flow_ingest`, with their raw bytes unchanged."""
    quarantined_df = read_appended(spark, target).filter(
        col("outcome") == "quarantined"
    )
    return quarantined_df.select("file_name", "reason", "raw_line")


def start_flow_dedup(
    flows: DataFrame,
    target: str,
    every: str | None = None,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Append each distinct flow once, even if duplicates arrive late. State stores a 32-byte digest, not the row."""
    # Adding zero normalises -0.0 to 0.0; they compare equal but serialise differently.
    exprs = (
        f"{name} + 0 AS {name}" if dtype in ("float", "double") else name
        for name, dtype in flows.dtypes
    )
    dedup_keys = {
        "digest": unhex(sha2(to_json(expr(f"struct({', '.join(exprs)})")), 256)),
        "hour_start": period_start(col("stime"), HOUR),
    }
    keyed_df = _with_window_watermark(
        flows.withColumns(dedup_keys), "hour_start", HOUR, max_lateness
    )
    pin_settings(flows.sparkSession, target, max_lateness=max_lateness)
    return append_to_table(
        keyed_df.dropDuplicates(list(dedup_keys)).drop(*dedup_keys), target, every
    )


def start_attack_timeline(
    flows: DataFrame,
    target: str,
    every: str | None = None,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert traffic per clock hour and category into `ATTACK_TIMELINE`, updating it as late flows arrive."""
    hourly_df = flows.filter(present("stime")).withColumn(
        "hour_start", period_start(col("stime"), HOUR)
    )
    timeline_df = (
        _with_window_watermark(hourly_df, "hour_start", HOUR, max_lateness)
        .groupBy("hour_start", category())
        .agg(
            count("*").alias("flows"),
            attack_count().alias("attacks"),
            total("sbytes").alias("bytes_sent"),
        )
    )
    pin_settings(flows.sparkSession, target, max_lateness=max_lateness)
    return ATTACK_TIMELINE.feed(timeline_df, target, every)


def start_source_totals(
    flows: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert suspicious-source metrics for every source IP. The output table is the only state."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("srcip").agg(
            count("*").alias("total_connections"),
            attack_count().alias("attack_connections"),
            F.sum("sbytes").alias("total_bytes_sent"),
            F.min("stime").alias("first_stime"),
            F.max("stime").alias("last_stime"),
            collect_set(category()).alias("attack_types"),
        )

    input_df = flows.select("srcip", "label", "sbytes", "stime", "attack_cat")
    return SOURCE_TOTALS.feed(input_df, target, every, aggregate_batch)


def read_source_totals(spark: SparkSession, target: str) -> DataFrame:
    """Read the metrics written by `start_source_totals`, with each source's categories sorted and joined."""
    return SOURCE_TOTALS.read(spark, target).withColumn(
        "attack_types", join_sorted(col("attack_types"))
    )


def start_flood_alerts(
    flows: DataFrame,
    target: str,
    every: str | None = None,
    max_lateness: timedelta | None = None,
    min_flows: int = 15,
    window_seconds: int = 60,
    slide_seconds: int = 30,
) -> StreamingQuery:
    """Upsert a row into `FLOOD_ALERTS` for each destination and sliding window with at least `min_flows` flows.

    A flood can have an unbounded number of sources, so they are not collected into a set. Distinct
    sources are counted by emitting an extra row the first time each one appears in a window.
    """
    window = F.window(
        period_start(col("stime"), 1),
        f"{window_seconds} seconds",
        f"{slide_seconds} seconds",
    )
    windowed_df = (
        flows.filter(present("dstip", "stime"))
        .select("dstip", window["start"].alias("window_start"), "srcip", "sbytes")
        .transform(_with_window_watermark, "window_start", window_seconds, max_lateness)
    )
    dedup_keys = ["dstip", "window_start", "srcip"]
    distinct_sources_df = deduplicate_stream(
        windowed_df.filter(present("srcip")).select(*dedup_keys), dedup_keys
    )
    counts_df = (
        windowed_df.drop("srcip")
        .unionByName(distinct_sources_df, allowMissingColumns=True)
        .groupBy("dstip", "window_start")
        .agg(
            count_if(col("srcip").isNull()).alias("flows"),
            count("srcip").alias("sources"),
            total("sbytes").alias("bytes_sent"),
        )
    )
    window_settings = window_seconds, slide_seconds
    pin_settings(
        flows.sparkSession,
        target,
        max_lateness=max_lateness,
        min_flows=min_flows,
        windows=window_settings,
    )
    return FLOOD_ALERTS.feed(counts_df.filter(col("flows") >= min_flows), target, every)


def start_attack_replies(
    flows: DataFrame,
    target: str,
    every: str | None = None,
    max_lateness: timedelta | None = None,
    within_seconds: int = 300,
    lanes: int = REPLY_SALT_BUCKETS,
) -> StreamingQuery:
    """Append an alert when a victim connects back to its attacker within `within_seconds`, in any arrival order.

    The join key includes a time bucket, so only flows that are close in time are compared. Each attack
    is emitted to its own bucket and the next. Attacks and replies are each salted into `lanes` buckets,
    which spreads a skewed host pair over `lanes` squared join keys at the cost of `lanes` times the state.
    """
    cross_host_df = flows.filter(present("stime") & (col("srcip") != col("dstip")))

    def bucket_distinct_events(
        rows: DataFrame, column_names: list[str], *offsets: int
    ) -> DataFrame:
        time_buckets = array(
            *(period_start(col("stime") + offset, within_seconds) for offset in offsets)
        )
        df = rows.select("srcip", "dstip", "stime", explode(time_buckets)).toDF(
            *column_names, "slice"
        )
        return deduplicate_stream(
            _with_window_watermark(df, "slice", within_seconds, max_lateness),
            df.columns,
        )

    attacks_df = bucket_distinct_events(
        cross_host_df.filter(is_attack()),
        ["attacker", "victim", "attack_stime"],
        0,
        within_seconds,
    )
    replies_df = bucket_distinct_events(
        cross_host_df, ["victim", "attacker", "reply_stime"], 0
    )
    delay = col("reply_stime") - col("attack_stime")
    bucket_keys = ["slice", "attack_lane", "reply_lane"]
    matches_df = (
        attacks_df.withColumns(
            {
                "attack_lane": hash_salt("attack_stime", lanes),
                "reply_lane": explode_salts(lanes),
            }
        )
        .join(
            replies_df.withColumns(
                {
                    "attack_lane": explode_salts(lanes),
                    "reply_lane": hash_salt("reply_stime", lanes),
                }
            ),
            ["attacker", "victim", *bucket_keys],
        )
        .filter((delay > 0) & (delay <= within_seconds))
    )
    pin_settings(
        flows.sparkSession,
        target,
        max_lateness=max_lateness,
        within_seconds=within_seconds,
        lanes=lanes,
    )
    return append_to_table(matches_df.drop(*bucket_keys), target, every)


def _with_window_watermark(
    rows: DataFrame, start: str, seconds: int, max_lateness: timedelta | None
) -> DataFrame:
    """Watermark `start` so that state for a window of `seconds` expires `max_lateness` after it ends, if set."""
    if max_lateness is None:
        return rows
    return rows.withWatermark(
        start, f"{max_lateness.total_seconds() + seconds} seconds"
    )
