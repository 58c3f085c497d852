"""Score flows by their deviation from normal traffic, to detect attacks that have no labelled examples.

The model is a frequency table: the number of normal flows in each feature bin, both overall and per
context (protocol and service). A flow's score is the mean surprisal (negative log probability) of its
bins given its context, in nats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    floor,
    lit,
    log,
    lower,
    map_from_entries,
    struct,
    transform,
    trim,
    try_element_at,
)

from flowmart.functions.logic import present
from flowmart.functions.numbers import number_array, null_to_zero
from flowmart.models.features import FEATURE_COLUMNS, BIN_COUNT, slots
from flowmart.sources.workspace import materialize

# Smoothing weight of the prior, in flows, so that rare contexts fall back to the overall distribution.
_PRIOR_FLOWS = 10


def learn_normal_profile(flows: DataFrame) -> DataFrame:
    """Count the `flows` with label 0 per `context` and bin (`slot`). Rows with a null context hold overall totals."""
    normal_bins = (
        flows.filter(col("label") == 0)
        .select(_context_hash(), slots())
        .select("context", _explode_bins())
    )
    context_counts = normal_bins.groupBy("context", "slot").count()
    grouped = context_counts.groupingSets(
        [["context", "slot"], ["slot"]], "context", "slot"
    )
    return grouped.agg(F.sum("count").alias("flows"))


def score_anomalies(
    profile: DataFrame, flows: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return each flow's `keep` columns and `anomaly_score`. Higher scores are more anomalous.

    Each flow is joined to one row holding all bin surprisals for its context, so summing them needs no shuffle.
    """
    # Safe to collect: there are only a few thousand bins, regardless of traffic volume.
    bin_counts = dict(
        profile.filter(col("context").isNull()).select("slot", "flows").collect()
    )
    total_flows = sum(bin_counts.values()) / len(FEATURE_COLUMNS)
    priors = number_array(
        (bin_counts.get(bin_id, 0) + 0.5) / (total_flows + 0.5)
        for bin_id in range(BIN_COUNT)
    )

    def to_surprisal(probability: Column) -> Column:
        # Use integer millionths so sums are order-independent and identical flows get identical scores.
        return floor(-1e6 * log(probability)).cast("int")

    def compute_context_surprisal(prior: Column, bin_id: Column) -> Column:
        smoothed_count = (
            null_to_zero(try_element_at("in_both", bin_id)) + _PRIOR_FLOWS * prior
        )
        return to_surprisal(smoothed_count / (col("in_context") + _PRIOR_FLOWS))

    context_surprisals = materialize(
        profile.filter(present("context"))
        .groupBy("context")
        .agg(
            map_from_entries(collect_list(struct("slot", "flows"))).alias("in_both"),
            (F.sum("flows") / len(FEATURE_COLUMNS)).alias("in_context"),
        )
        .select(
            "context", transform(priors, compute_context_surprisal).alias("surprises")
        )
    )

    def add_bin_surprisal(acc: Column, bin_id: Column) -> Column:
        return acc + coalesce(col("surprises")[bin_id], to_surprisal(priors[bin_id]))

    score = (
        aggregate("slots", lit(0).cast("bigint"), add_bin_surprisal)
        / len(FEATURE_COLUMNS)
        / 1e6
    )
    joined = flows.select(*keep, _context_hash(), slots()).join(
        context_surprisals, "context", "left"
    )
    return joined.select(*keep, score.alias("anomaly_score"))


def _context_hash() -> Column:
    return F.hash(lower(concat_ws("/", trim("proto"), trim("service")))).alias(
        "context"
    )


def _explode_bins() -> Column:
    # A plain explode would add a filter for empty arrays, which computes the bins a second time.
    return explode_outer("slots").alias("slot")
