"""Complete traffic breakdowns, without the thresholds and limits of the standard reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    hypot,
    sqrt,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType

from flowmart.functions.flows import NORMAL, attack_count, category, is_attack, subnet
from flowmart.functions.logic import present
from flowmart.functions.numbers import null_to_zero, percent, total
from flowmart.functions.times import hour_of_day, utc_day
from flowmart.operators.columns import unpivot_columns, with_column_names
from flowmart.operators.relational import top_k_per_group

RATE_DIMENSIONS = ("hour", "srcip", "dstip", "dsport", "proto", "service")
ROLLUP_LEVELS = ("day", "proto", "service", "attack_cat")


def true_attack_rates(flows: DataFrame) -> DataFrame:
    """Compute the attack rate, to two decimal places, for each hour of day, host, port, protocol and service."""
    return (
        flows.withColumn("hour", hour_of_day(col("stime")).cast("string"))
        .unpivot("label", list(RATE_DIMENSIONS), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(count("*").alias("flows"), attack_count().alias("attacks"))
        .withColumn("attack_rate", percent(col("attacks"), col("flows")))
    )


def traffic_rollup(flows: DataFrame) -> DataFrame:
    """Roll up traffic by day, protocol, service and category, with subtotals.

    `depth` is the number of levels a row is grouped by, which distinguishes subtotals from nulls in
    the data. Flows are pre-aggregated per source before the rollup expands them into five grouping sets.
    """
    aggregates = _volume_aggregates()
    per_source = flows.groupBy(
        utc_day(col("stime")).alias("day"), "proto", "service", category(), "srcip"
    ).agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    return (
        per_source.rollup(*ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in aggregates),
            count_distinct("srcip").alias("sources"),
        )
        .select("depth", *ROLLUP_LEVELS, *aggregates, "sources")
    )


def subnet_traffic_matrix(flows: DataFrame) -> DataFrame:
    """Aggregate flows, attacks and bytes by source and destination /24 subnet."""
    pairs = flows.groupBy(
        subnet(col("srcip")).alias("src_subnet"),
        subnet(col("dstip")).alias("dst_subnet"),
    )
    return pairs.agg(
        *(aggregate.alias(name) for name, aggregate in _volume_aggregates().items())
    )


def top_ports_per_attack_type(flows: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` port and protocol pairs per attack category, with their share of its attacks."""
    attack_counts = (
        flows.filter(is_attack() & present("dsport", "proto"))
        .groupBy(category(), "dsport", "proto")
        .agg(count("*").alias("attacks"))
    )
    top_ports = top_k_per_group(
        attack_counts, ["attack_cat"], [desc("attacks"), "dsport", "proto"], k
    )
    totals = attack_counts.groupBy("attack_cat").agg(
        F.sum("attacks").alias("all_attacks")
    )
    share = col("attacks") / col("all_attacks")
    return top_ports.join(totals, "attack_cat").select(
        "attack_cat", "position", "dsport", "proto", "attacks", share.alias("share")
    )


def label_category_conflicts(flows: DataFrame) -> DataFrame:
    """Count the flows whose label is null, is neither 0 nor 1, or conflicts with their category."""
    label = col("label")
    conflict_type = (
        when(label.isNull(), "no_label")
        .when(~label.isin(0, 1), "bad_label")
        .when(is_attack() & (category() == NORMAL), "attack_without_type")
        .when(~is_attack() & (category() != NORMAL), "type_without_attack")
    )
    return (
        flows.filter(conflict_type.isNotNull())
        .groupBy(conflict_type.alias("problem"), category())
        .agg(count("*").alias("flows"), count_distinct("srcip").alias("sources"))
    )


def feature_correlations(flows: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean for normal and attack flows, and its correlation with the label."""
    features = [
        field.name
        for field in flows.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in ("stime", "ltime", "label")
    ]
    class_stats = (
        unpivot_columns(
            flows.filter(col("label").isin(0, 1)), features, "double", "label"
        )
        .filter(present("value"))
        .groupBy("index", "label")
        .agg(
            count("*").alias("flows"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    # For a binary label, the Pearson (point-biserial) correlation follows from the per-class means and variances.
    mean_normal, mean_attack = (
        F.max(when(col("label") == label, col("mean"))) for label in (0, 1)
    )
    attack_share = F.sum(col("flows") * col("label")) / F.sum("flows")
    between_std = (mean_attack - mean_normal) * sqrt(attack_share * (1 - attack_share))
    within_std = sqrt(F.sum(col("flows") * col("variance")) / F.sum("flows"))
    summary = class_stats.groupBy("index").agg(
        F.sum("flows").alias("flows"),
        mean_normal.alias("mean_normal"),
        mean_attack.alias("mean_attack"),
        when(
            F.min("low") < F.max("high"),
            try_divide(between_std, hypot(between_std, within_std)),
        ).alias("correlation"),
    )
    return with_column_names(summary, features).select(
        col("column_name").alias("feature"),
        null_to_zero("flows").alias("flows"),
        "mean_normal",
        "mean_attack",
        "correlation",
    )


def _volume_aggregates() -> dict[str, Column]:
    return {
        "flows": count("*"),
        "attacks": attack_count(),
        "bytes_sent": total("sbytes"),
        "bytes_received": total("dbytes"),
    }
