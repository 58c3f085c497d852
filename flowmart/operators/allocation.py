"""First-come, first-served allocation of limited resources to all-or-nothing requests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from flowmart.operators.graphs import connected_components
from flowmart.operators.ordered import with_running_aggregates
from flowmart.operators.relational import lookup_join, union_all
from flowmart.sources.workspace import (
    materialize,
    scratch_scope,
    materialize_next_state,
)

_CLAIM_COLUMNS = ("request", "resource", "amount", "available")


def refused_requests(claims: DataFrame, block_claims: int = 200_000) -> DataFrame:
    """Return the `request` IDs that are refused when requests are processed in ascending order.

    Each row of `claims` requests a positive `amount` of a `resource` whose initial capacity is
    `available`. A request has at most one claim per resource. It is granted if the remaining
    capacity covers all of its claims; otherwise nothing is allocated to it.

    The result matches sequential processing and is computed by the same iterative algorithm at any scale:

    1. Drop claims on resources whose capacity covers total demand.
    2. Range-partition the remaining claims by group and request into blocks of about `block_claims`,
       so a skewed group is split into consecutive request ranges. Replay all blocks in parallel.
    3. Resolve requests using bounds: grant a request that fits even if all earlier unresolved
       requests are granted, and refuse one that does not fit even if none of them is.

    The first pass groups each request by one of its resources. Later passes regroup unresolved
    requests by connected component, so independent dependency chains resolve in the same pass.
    """
    refused = []
    claims = claims.select(*_CLAIM_COLUMNS, lit(False).alias("granted"))
    while True:
        with scratch_scope() as scope:
            contested = _contested_claims(claims)
            groups = (
                _groups_by_component(contested)
                if refused
                else _groups_by_resource(contested)
            )
            decisions = scope.keep(
                materialize(
                    _replay(
                        contested.join(groups, "request"),
                        ceil(contested.count() / block_claims),
                    )
                )
            )
            refused.append(decisions.filter("NOT granted").select("request"))
            if decisions.filter("granted IS NULL").isEmpty():
                return union_all(refused)
            active = decisions.filter("granted IS NOT FALSE").fillna(False)
            claims = scope.keep(
                materialize_next_state(
                    claims, contested.select(*_CLAIM_COLUMNS).join(active, "request")
                )
            )


def _contested_claims(claims: DataFrame) -> DataFrame:
    """Return pending claims on oversubscribed resources, with the running total of pending demand as `wanted`.

    Granted claims are removed, and their amounts are subtracted from `available` for later claims.
    """
    granted = col("granted")
    amount = col("amount")
    oversubscribed = (
        claims.groupBy("resource")
        .agg((F.sum(amount) > F.min("available")).alias("scarce"))
        .filter("scarce")
    )
    totals = {"taken": when(granted, amount), "wanted": when(~granted, amount)}
    with_totals = with_running_aggregates(
        lookup_join(claims, oversubscribed, ["resource"], "left_semi"),
        ["resource"],
        ["request"],
        totals,
    )
    return (
        with_totals.filter(~granted)
        .withColumn("available", col("available") - col("taken"))
        .select(*_CLAIM_COLUMNS, "wanted")
    )


def _groups_by_resource(claims: DataFrame) -> DataFrame:
    return claims.groupBy("request").agg(
        xxhash64(F.max(struct("wanted", "resource"))["resource"]).alias("group")
    )


def _groups_by_component(claims: DataFrame) -> DataFrame:
    """Group requests by connected component. Groups only affect partitioning, so hash collisions are harmless."""
    edges = claims.select(
        col("request").alias("source"), xxhash64("resource").alias("target")
    )
    return (
        connected_components(edges).select("node", "component").toDF("request", "group")
    )


def _replay(claims: DataFrame, blocks: int) -> DataFrame:
    """Return whether each request is `granted`, or null if that depends on requests in other blocks."""
    columns = [*_CLAIM_COLUMNS, "wanted"]

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        allocated = Counter()
        refused_demand = Counter()
        decisions = {}
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in columns))
        )
        for request, group in groupby(rows, itemgetter(0)):
            request_claims = [row[1:] for row in group]
            amounts = {resource: amount for resource, amount, _, _ in request_claims}
            decisions[request] = None
            if any(
                allocated[resource] + amount > available
                for resource, amount, available, _ in request_claims
            ):
                decisions[request] = False
                refused_demand.update(amounts)
            elif all(
                demand - refused_demand[resource] <= available
                for resource, _, available, demand in request_claims
            ):
                decisions[request] = True
                allocated.update(amounts)
        yield pa.record_batch(
            {
                "request": pa.array(decisions, pa.int64()),
                "granted": pa.array(decisions.values(), pa.bool_()),
            }
        )

    partitioned = claims.repartitionByRange(
        max(blocks, 1), "group", "request"
    ).sortWithinPartitions("request")
    return partitioned.mapInArrow(allocate_partition, "request bigint, granted boolean")
