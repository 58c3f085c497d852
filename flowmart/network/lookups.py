"""Common ad hoc queries over the flows in a data directory. They also serve as templates for new queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, stddev_samp

from flowmart.functions.flows import attack_count, category, is_attack
from flowmart.functions.logic import present
from flowmart.functions.numbers import (
    DOUBLE_DIGITS,
    FLOAT_DIGITS,
    percent,
    round_significant,
    rounded_mean,
)
from flowmart.functions.text import join_distinct
from flowmart.functions.times import hour_of_day, epoch_to_timestamp, utc_day
from flowmart.network.cleaning import RETYPED_COLUMNS
from flowmart.network.reports import UNKNOWN_SERVICE
from flowmart.operators.columns import cast_numeric_columns
from flowmart.operators.relational import global_aggregate
from flowmart.sources.captures import split_fields
from flowmart.sources.tables import FLOW_COLUMNS, read_flows, read_table

REMOTE_LOGIN_SERVICES = ("ssh", "telnet", "rdp", "vnc")


def archived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived flow lines into `line_id` and string columns with lowercase names."""
    lines = split_fields(read_table(spark, data_dir, "flow_lines"))
    return lines.filter(~col("blank") & ~col("surplus")).select(
        "line_id", *FLOW_COLUMNS
    )


def archived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six numeric columns of each archived flow, with null for values that cannot be cast."""
    return cast_numeric_columns(
        archived_fields(spark, data_dir).select("line_id", *RETYPED_COLUMNS),
        RETYPED_COLUMNS,
        strict=False,
    )


def archive_preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return `k` arbitrary archived flows to check that fields align with their column names."""
    return archived_fields(spark, data_dir).limit(k)


def fast_uploads(
    spark: SparkSession,
    data_dir: str,
    min_bytes: int = 100_000,
    seconds_below: int = 600,
) -> DataFrame:
    """Return short TCP flows with a known service that sent at least `min_bytes` and more than they received."""
    flows = read_flows(spark, data_dir).filter(
        (col("proto") == "tcp") & (col("service") != UNKNOWN_SERVICE)
    )
    bytes_sent = col("sbytes")
    uploads = flows.filter(
        (bytes_sent >= min_bytes)
        & (bytes_sent > col("dbytes"))
        & (col("dur") < seconds_below)
    )
    return uploads.select("srcip", "dstip", "service", "dur", "sbytes", "dbytes")


def remote_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flows for remote shell and remote desktop services."""
    logins = read_flows(spark, data_dir).filter(
        col("service").isin(*REMOTE_LOGIN_SERVICES)
    )
    return logins.select("srcip", "dstip", "service", "stime", "label")


def attack_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all attacks with start and end timestamps, for correlation with other logs."""
    timestamps = epoch_to_timestamp(col("stime")).alias(
        "started_at"
    ), epoch_to_timestamp(col("ltime")).alias("ended_at")
    return (
        read_flows(spark, data_dir)
        .filter(is_attack())
        .select(*timestamps, "srcip", "dstip", category())
    )


def flows_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by final connection state."""
    return read_flows(spark, data_dir).groupBy("state").agg(count("*").alias("flows"))


def flows_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by service and protocol."""
    return (
        read_flows(spark, data_dir)
        .groupBy("service", "proto")
        .agg(count("*").alias("flows"))
    )


def flows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows by UTC start date to reveal gaps in the capture."""
    return (
        read_flows(spark, data_dir)
        .groupBy(utc_day(col("stime")).alias("day"))
        .agg(count("*").alias("flows"))
    )


def bytes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the bytes sent and received by UTC hour of day."""
    valid_flows = read_flows(spark, data_dir).filter(present("stime"))
    by_hour = valid_flows.groupBy(hour_of_day(col("stime")).alias("hour_of_day"))
    return by_hour.agg(
        F.sum("sbytes").alias("bytes_sent"), F.sum("dbytes").alias("bytes_received")
    )


def daily_attack_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attack rate per UTC day, truncated to a whole percentage as in the standard reports."""
    by_day = (
        read_flows(spark, data_dir)
        .filter(present("stime"))
        .groupBy(utc_day(col("stime")).alias("day"))
    )
    return by_day.agg(
        percent(attack_count(), count("*"), exact=False).alias("attack_rate")
    )


def attacks_per_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows and attacks by source TTL, which can often fingerprint attack tools."""
    by_ttl = read_flows(spark, data_dir).groupBy("sttl")
    return by_ttl.agg(count("*").alias("flows"), attack_count().alias("attacks"))


def protocol_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protocol's percentage of all flows."""
    counts = read_flows(spark, data_dir).groupBy("proto").agg(count("*").alias("flows"))
    return counts.withColumn(
        "percentage", percent(col("flows"), global_aggregate(counts, F.sum("flows")))
    )


def ports_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct ports contacted on each destination host."""
    return (
        read_flows(spark, data_dir)
        .groupBy("dstip")
        .agg(count_distinct("dsport").alias("ports"))
    )


def protocols_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct protocols for each destination host, in sorted order."""
    host_protocols = read_flows(spark, data_dir).select("dstip", "proto").distinct()
    return host_protocols.groupBy("dstip").agg(
        join_distinct("proto").alias("protocols")
    )


def sources_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's last-seen time and maximum connection duration."""
    by_source = read_flows(spark, data_dir).groupBy("srcip")
    return by_source.agg(
        F.max("ltime").alias("last_ltime"), F.max("dur").alias("longest_duration")
    )


def service_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's mean duration, and its mean bytes sent rounded to an integer."""
    by_service = read_flows(spark, data_dir).groupBy("service")
    return by_service.agg(
        avg("dur").alias("mean_duration"),
        rounded_mean("sbytes").alias("mean_bytes_sent"),
    )


def category_duration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of duration per category. Scripted attacks have low variance."""
    return (
        read_flows(spark, data_dir)
        .groupBy(category())
        .agg(stddev_samp("dur").alias("stdev_duration"))
    )


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum duration per final state as decimals, for export to systems without floats."""
    by_state = read_flows(spark, data_dir).groupBy("state")
    return by_state.agg(
        round_significant(avg("dur"), DOUBLE_DIGITS, "decimal(38,6)").alias(
            "mean_duration"
        ),
        round_significant(F.max("dur"), FLOAT_DIGITS, "decimal(38,6)").alias(
            "longest_duration"
        ),
    )
