"""Standard intrusion reports.

Each report accepts flows with or without nulls in `attack_cat`. Ranking ties are broken by
ascending group key, and `k=None` removes the row limit. Several reports truncate the attack rate
to a whole percentage; `exact_rates=True` returns the true rate to two decimal places instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from flowmart.functions.flows import NORMAL, attack_count, category, is_attack
from flowmart.functions.logic import present
from flowmart.functions.numbers import FLOAT_DIGITS, percent, round_float, rounded_mean
from flowmart.functions.text import join_distinct
from flowmart.functions.times import hour_of_day
from flowmart.operators.relational import top_k

UNKNOWN_SERVICE = "-"


def flow_preview(flows: DataFrame, k: int = 10) -> DataFrame:
    """Return the main columns of `k` arbitrary flows."""
    return flows.select(
        category(), "label", "srcip", "dstip", "proto", "dur", "sbytes", "dbytes"
    ).limit(k)


def attack_distribution(flows: DataFrame) -> DataFrame:
    """Return the share of flows, mean duration and mean bytes per category, including normal traffic."""
    report = flows.groupBy(category()).agg(
        count("*").alias("frequency"),
        _share_of_categories(count("*")).alias("percentage"),
        round_float(avg("dur"), 2).alias("avg_duration"),
        rounded_mean("sbytes").alias("avg_bytes_sent"),
        rounded_mean("dbytes").alias("avg_bytes_downloaded"),
    )
    return top_k(report, "frequency", ["attack_cat"], None)


def top_attack_types(flows: DataFrame, k: int | None = 10) -> DataFrame:
    """Return the top `k` categories by flow count with their share of the total, excluding 'Normal' flows."""
    counts = (
        flows.filter(col("attack_cat") != NORMAL)
        .groupBy("attack_cat")
        .agg(count("*").alias("frequency"))
    )
    share = _share_of_categories(col("frequency"))
    return top_k(counts.withColumn("percentage", share), "frequency", ["attack_cat"], k)


def attacks_by_hour(flows: DataFrame, exact_rates: bool = False) -> DataFrame:
    """Count flows and attacks per UTC hour of the day across all dates, busiest hour first."""
    report = (
        flows.filter(present("stime"))
        .groupBy(hour_of_day(col("stime")).alias("hour_of_day"))
        .agg(
            count("*").alias("total_traffic"),
            attack_count().alias("attacks"),
            percent(attack_count(), count("*"), exact_rates).alias(
                "attack_rate_percentage"
            ),
        )
    )
    return top_k(report, "total_traffic", ["hour_of_day"], None)


def suspicious_sources(
    flows: DataFrame, k: int | None = 20, exact_rates: bool = False
) -> DataFrame:
    """Return the top `k` sources by attack count."""
    report = _aggregate_activity(flows, "srcip").select(
        "srcip",
        col("flows").alias("total_connections"),
        col("attacks").alias("attack_connections"),
        _attack_rate(exact_rates).alias("attack_rate"),
        col("bytes_sent").alias("total_bytes_sent"),
        "attack_types",
    )
    return top_k(report, "attack_connections", ["srcip"], k)


def top_senders(flows: DataFrame, k: int | None = 20) -> DataFrame:
    """Return the top `k` sources by bytes sent, excluding those that sent none."""
    report = flows.groupBy("srcip").agg(
        count("*").alias("total_connections"),
        F.sum("sbytes").alias("total_bytes_sent"),
        rounded_mean("sbytes").alias("avg_bytes_sent"),
        attack_count().alias("attack_count"),
    )
    return top_k(
        report.filter(col("total_bytes_sent") > 0), "total_bytes_sent", ["srcip"], k
    )


def small_payload_attacks(flows: DataFrame, bytes_below: int = 100) -> DataFrame:
    """Count each source's attack flows that sent fewer than `bytes_below` bytes, which is typical of probes."""
    probes = flows.filter(is_attack() & (col("sbytes") < bytes_below))
    return probes.groupBy("srcip").agg(count("*").alias("total_connections"))


def targeted_hosts(
    flows: DataFrame, attacks_over: int = 5, k: int | None = 20
) -> DataFrame:
    """Return the top `k` attacked destinations by distinct sources. `unique_attackers` includes benign sources."""
    # category() is never null, so a null attack_cat marks the row aggregated from the (dstip, srcip) grouping set.
    by_category = (
        flows.select("dstip", "srcip", "label", category())
        .groupingSets(
            [["dstip", "srcip"], ["dstip", "attack_cat"]],
            "dstip",
            "srcip",
            "attack_cat",
        )
        .agg(count("*").alias("flows"), attack_count().alias("attacks"))
        .groupBy("dstip", "attack_cat")
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("attacks").alias("attacks"),
            count("srcip").alias("sources"),
        )
    )
    hosts = by_category.groupBy("dstip").agg(
        *(
            F.sum(when(col("attack_cat").isNull(), col(name))).alias(name)
            for name in ("flows", "attacks")
        ),
        join_distinct("attack_cat").alias("attack_types"),
        F.sum("sources").alias("unique_attackers"),
    )
    report = hosts.filter(col("attacks") > attacks_over).select(
        "dstip",
        col("flows").alias("total_connections"),
        col("attacks").alias("attack_count"),
        _attack_rate(exact=True).alias("attack_rate"),
        "attack_types",
        "unique_attackers",
    )
    return top_k(report, "unique_attackers", ["dstip"], k)


def targeted_ports(
    flows: DataFrame, flows_over: int = 5, k: int | None = 20, exact_rates: bool = False
) -> DataFrame:
    """Return the top `k` (destination port, protocol) pairs by flow count."""
    ports = _aggregate_activity(flows, "dsport", "proto").filter(
        col("flows") > flows_over
    )
    report = ports.select(
        "dsport",
        "proto",
        col("flows").alias("connection_count"),
        col("attacks").alias("attack_count"),
        _attack_rate(exact_rates).alias("attack_rate"),
        "attack_types",
    )
    return top_k(report, "connection_count", ["dsport", "proto"], k)


def exploited_protocols(
    flows: DataFrame,
    flows_over: int = 100,
    k: int | None = 20,
    exact_rates: bool = False,
) -> DataFrame:
    """Return the top `k` protocols by flow count, with mean duration and bytes.

    By default every flow counts towards the numerator of `attack_rate`, so the rate is
    always 100. With `exact_rates`, only attack flows are counted.
    """
    numerator = attack_count() if exact_rates else count("*")
    report = flows.groupBy("proto").agg(
        count("*").alias("total_connections"),
        attack_count().alias("attack_count"),
        percent(numerator, count("*")).alias("attack_rate"),
        round_float(avg("dur"), 4).alias("avg_duration"),
        rounded_mean("sbytes").alias("average_bytes_sent"),
        rounded_mean("dbytes").alias("average_bytes_downloaded"),
    )
    return top_k(
        report.filter(col("total_connections") > flows_over),
        "total_connections",
        ["proto"],
        k,
    )


def risky_services(
    flows: DataFrame,
    flows_over: int = 50,
    k: int | None = 20,
    exact_rates: bool = False,
) -> DataFrame:
    """Return the top `k` known services by attack rate, among those with more than `flows_over` flows."""
    services = _aggregate_activity(
        flows.filter(col("service") != UNKNOWN_SERVICE), "service"
    )
    report = services.filter(col("flows") > flows_over).select(
        "service",
        col("flows").alias("usage_count"),
        col("attacks").alias("attack_count"),
        _attack_rate(exact_rates).alias("vulnerability_rate"),
        col("attack_types").alias("common_attacks"),
    )
    return top_k(report, "vulnerability_rate", ["service"], k)


def protocol_durations(
    flows: DataFrame, flows_over: int = 100, k: int | None = 20
) -> DataFrame:
    """Return the top `k` protocols by mean duration (nulls first), among those with more than `flows_over` flows."""
    report = flows.groupBy("proto").agg(
        count("*").alias("usage_count"),
        round_float(avg("dur"), 4).alias("average_duration"),
        round_float(F.max("dur"), 0, FLOAT_DIGITS).alias("maximum_duration"),
        round_float(stddev_samp("dur"), 0).alias("stdev_duration"),
        attack_count().alias("attack_count"),
    )
    return top_k(
        report.filter(col("usage_count") > flows_over), "average_duration", ["proto"], k
    )


def _aggregate_activity(flows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `flows`, `attacks`, `bytes_sent` and `attack_types` (including 'Normal') by `keys`.

    Collecting a set requires a slow sort-based aggregate, so the flows are first reduced by a hash
    aggregate to one row per group and category.
    """
    by_category = flows.groupBy(*keys, category()).agg(
        count("*").alias("flows"),
        attack_count().alias("attacks"),
        F.sum("sbytes").alias("bytes_sent"),
    )
    sums = (F.sum(name).alias(name) for name in ("flows", "attacks", "bytes_sent"))
    return by_category.groupBy(*keys).agg(
        *sums, join_distinct("attack_cat").alias("attack_types")
    )


def _share_of_categories(flows: Column) -> Column:
    """Return each category's flow count as a percentage of the total.

    The unpartitioned window covers only one row per category. A subquery for the total would rescan the flows.
    """
    return percent(flows, F.sum(flows).over(Window.partitionBy()))


def _attack_rate(exact: bool) -> Column:
    return percent(col("attacks"), col("flows"), exact)
