"""Approximate aggregations using mergeable sketches, for when an exact result is not worth a large shuffle."""

from __future__ import annotations

from decimal import Decimal
from math import ceil, inf, nan

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    left,
    length,
    lit,
    nanvl,
    spark_partition_id,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from flowmart.functions.logic import present
from flowmart.functions.times import utc_day

QUANTILE_MEASURES = ("dur", "sbytes", "dbytes")
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Sketches from the scan tasks are merged into this many salt buckets before a single task does the final merge.
_MERGE_SALT_BUCKETS = 256


def daily_source_sketches(flows: DataFrame, precision: int = 13) -> DataFrame:
    """Return the `flows` count and a HyperLogLog sketch of `sources` per destination and UTC day.

    A sketch has 2 ** `precision` registers; the default gives a standard error of about 1.2%.
    """
    # Hash the addresses first because the sketch ignores empty strings.
    source_hash = when(present("srcip"), xxhash64("srcip"))
    return (
        flows.filter(present("dstip"))
        .groupBy("dstip", utc_day(col("stime")).alias("day"))
        .agg(
            count("*").alias("flows"),
            hll_sketch_agg(source_hash, precision).alias("sources"),
        )
    )


def approx_unique_sources(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources per destination over any subset of days from `daily_source_sketches`."""
    return daily_sketches.groupBy("dstip").agg(
        F.sum("flows").alias("flows"),
        hll_sketch_estimate(hll_union_agg("sources")).alias("approx_sources"),
    )


def approx_flow_quantiles(flows: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Estimate the p50, p95 and p99 of duration and bytes per protocol using KLL sketches.

    Each estimate is a value observed for that protocol. The rank error is about 0.05% at the default size.
    NaN is treated as the largest value.
    """

    def build_summary(measure: str) -> Column:
        value = col(measure).cast("double")
        sketch = kll_sketch_agg_double(nanvl(value, lit(inf)), sketch_size).alias(
            "sketch"
        )
        counts = count(value).alias("values"), count_if(isnan(value)).alias("nans")
        return struct(
            *counts, F.max(when(~isnan(value), value)).alias("largest"), sketch
        ).alias(measure)

    def estimate_quantile(level: float) -> Column:
        """Estimate the quantile at `level`.

        The sketch ignores NaN, so NaN is stored as infinity and the counts distinguish the two.
        """
        is_nan = F.ceil(lit(Decimal(str(level))) * col("value_count")) > col(
            "value_count"
        ) - col("nans")
        return when(is_nan, nan).otherwise(
            least(kll_sketch_get_quantile_double("sketch", lit(level)), "largest")
        )

    quantiles = (
        estimate_quantile(level).alias(name) for name, level in QUANTILES.items()
    )
    return (
        flows.groupBy("proto", _partition_salt())
        .agg(*map(build_summary, QUANTILE_MEASURES))
        .unpivot("proto", list(QUANTILE_MEASURES), "measure", "summary")
        .filter(col("summary.values") > 0)
        .groupBy("proto", "measure")
        .agg(
            F.sum("summary.values").alias("value_count"),
            F.sum("summary.nans").alias("nans"),
            F.max("summary.largest").alias("largest"),
            kll_merge_agg_double("summary.sketch", sketch_size).alias("sketch"),
        )
        .select("proto", "measure", "value_count", *quantiles)
    )


def heavy_host_pairs(flows: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find heavy-hitter host pairs in a single scan.

    The result includes every pair with at least a `min_support` fraction of all flows, and none below half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all flows. It is sized to
    keep the error below `min_support / 4`, and pairs with an estimate of at least `0.75 * min_support` are kept.
    """
    capacity = lit(ceil(12 / min_support))
    # Prefix the key with the source address length so it can be split back into source and destination.
    pair_key = concat(length("srcip").cast("string"), lit(" "), "srcip", "dstip")
    partial_sketches = (
        flows.filter(present("srcip", "dstip"))
        .groupBy(_partition_salt())
        .agg(
            count("*").alias("flows"),
            call_function("approx_top_k_accumulate", pair_key, capacity).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would have no sketch to merge.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("flows").alias("flows"),
        call_function("approx_top_k_combine", col("sketch"), capacity).alias("sketch"),
    )
    top_pairs = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_support))
    )
    parts = split("item", " ", 2)
    srcip_length = parts[0].cast("int")
    addresses = parts[1]
    return (
        merged.select("flows", inline(top_pairs))
        .filter(col("count") >= 0.75 * min_support * col("flows"))
        .select(
            left(addresses, srcip_length).alias("srcip"),
            substr(addresses, srcip_length + 1).alias("dstip"),
            col("count").alias("approx_flows"),
        )
    )


def _partition_salt() -> Column:
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
