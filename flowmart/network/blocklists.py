"""Backtest a daily blocklist of the top attack sources against historical traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    expr,
    flatten,
    sort_array,
    struct,
    when,
)

from flowmart.functions.flows import attack_count
from flowmart.functions.logic import present
from flowmart.functions.numbers import total
from flowmart.functions.times import DAY, period
from flowmart.operators.relational import lookup_join, top_k_per_group
from flowmart.sources.workspace import materialize

# 0001-01-01 and 9999-12-31, in days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896
# A three-level hierarchy with this fan-out covers the full date range.
_FAN_OUT, _LEVELS = 160, 3


def blocklist_backtest(flows: DataFrame, size: int = 20) -> DataFrame:
    """Count the attack and normal flows blocked per UTC day by listing the top `size` attackers of all prior days.

    Cumulative attack counts never decrease, so a listed source was also in the top `size` of the sources
    that attacked on its most recent attack day. Only those candidates are carried forward, which avoids
    a cross join of sources and days.
    """
    daily = materialize(
        flows.withColumn("period", period(col("stime"), DAY) - _FIRST_DAY)
        .filter(col("period").between(0, _LAST_DAY - _FIRST_DAY))
        .groupBy("period", "srcip")
        .agg(
            count("*").alias("flows"),
            attack_count().alias("attacks"),
            count_if(col("label") == 0).alias("normal"),
        )
    )
    cumulative_attacks = F.sum("attacks").over(
        Window.partitionBy("srcip").orderBy("period")
    )
    attackers = daily.filter(present("srcip") & (col("attacks") > 0))
    scores = attackers.select(
        "period", struct((-cumulative_attacks).alias("rank"), "srcip").alias("tally")
    )
    top_sources = top_k_per_group(scores, ["period"], ["tally"], size)
    all_days = top_sources.unionByName(
        daily.select("period").distinct(), allowMissingColumns=True
    )
    blocklists = _prior_top_sources(
        materialize(
            all_days.groupBy("period").agg(collect_list("tally").alias("leaders"))
        ),
        size,
    )

    is_blocked = array_contains("leaders.srcip", col("srcip"))
    return (
        lookup_join(daily, blocklists, ["period"])
        .groupBy(
            date_from_unix_date((col("period") + _FIRST_DAY).cast("int")).alias("day")
        )
        .agg(
            F.max(F.size("leaders")).alias("listed_sources"),
            F.sum("flows").alias("flows"),
            F.sum("attacks").alias("attacks"),
            total(when(is_blocked, col("attacks"))).alias("blocked_attacks"),
            total(when(is_blocked, col("normal"))).alias("blocked_normal"),
        )
    )


def _prior_top_sources(
    periods: DataFrame, size: int, levels: int = _LEVELS
) -> DataFrame:
    """Return the top `leaders` before each `period`, recursively aggregating older history into coarser periods."""
    periods = periods.withColumn("longer", expr(f"period div {_FAN_OUT}"))
    prior_window = (
        Window.partitionBy("longer")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recent = periods.select(
        "period",
        "longer",
        _merge_top_sources(collect_list("leaders").over(prior_window), size).alias(
            "leaders"
        ),
    )
    if levels == 1:
        return recent.drop("longer")
    parent_periods = periods.groupBy(col("longer").alias("period")).agg(
        _merge_top_sources(collect_list("leaders"), size).alias("leaders")
    )
    older = _prior_top_sources(parent_periods, size, levels - 1).toDF(
        "longer", "distant"
    )
    return recent.join(older, "longer").select(
        "period", _merge_top_sources(array("leaders", "distant"), size).alias("leaders")
    )


def _merge_top_sources(rankings: Column, size: int) -> Column:
    """Merge rankings into the top `size` sources, deduplicating by `srcip` and keeping each source's best rank."""

    def append_distinct(acc: Column, entry: Column) -> Column:
        should_skip = (F.size(acc) == size) | array_contains(
            acc["srcip"], entry["srcip"]
        )
        return when(should_skip, acc).otherwise(array_append(acc, entry))

    return aggregate(
        sort_array(flatten(rankings)),
        array().cast("array<struct<rank: bigint, srcip: string>>"),
        append_distinct,
    )
