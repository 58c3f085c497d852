"""Iterative graph algorithms over a DataFrame of edges from `source` to `target`.

Intermediate state is checkpointed to shared storage, so a lost executor costs at most two iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from flowmart.functions.lanes import explode_salts, hash_salt
from flowmart.operators.ordered import BLOCK_COLUMN, assign_range_blocks
from flowmart.operators.relational import lookup_join, global_aggregate
from flowmart.sources.tables import literal_table
from flowmart.sources.workspace import (
    materialize,
    drop_scratch_tables,
    materialize_next_state,
)

_TELEPORT_NODE_ID = -1
_ITERATIONS_PER_WRITE = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (identified by its smallest node) and `component_size`.

    Edges are treated as undirected. Each iteration ranks the nodes randomly and merges each node into its
    lowest-ranked neighbour, until no edges remain. This shrinks any graph by a constant factor, so even a long
    path takes a logarithmic number of iterations (randomised contraction; Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    contractions: list[DataFrame] = []
    edges = materialize(_to_undirected_edges(edges))
    while not contractions or not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        contracted = _map_to_representatives(
            _map_to_representatives(edges, "source", representatives),
            "target",
            representatives,
        )
        edges = materialize_next_state(
            edges,
            _to_undirected_edges(contracted.where(col("source") != col("target"))),
        )

    membership = contractions[-1]
    for representatives in reversed(contractions[:-1]):
        membership = _map_to_representatives(representatives, "leader", membership)
    membership = materialize(membership)
    drop_scratch_tables(edges, *contractions)
    components = membership.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(membership, components, ["leader"]).drop("leader")


def compute_earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins` along a path with strictly increasing `time`.

    `arrival` is the earliest time of such a path's last edge, or negative infinity for an origin. Edges are
    range partitioned once into time blocks. Each iteration scans all blocks in parallel, extending paths through
    a whole block regardless of hop count, then prunes edges that can no longer improve an arrival. The number
    of iterations is therefore bounded by both the block count and the length of the longest path.
    """
    edges = materialize(
        assign_range_blocks(
            edges.select("source", "target", "time").distinct(),
            [],
            ["time", "source", "target"],
        )
    )
    initial_arrival = lit(float("-inf")).alias("arrival")
    arrivals = materialize(
        origins.select("node", initial_arrival, lit(True).alias("improved"))
    )
    earliest = least(F.min("arrival"), F.min("time"))
    while not edges.isEmpty():
        candidates = _compute_block_arrivals(edges, arrivals).unionByName(
            arrivals.drop("improved"), allowMissingColumns=True
        )
        improved = ~earliest.eqNullSafe(F.min("arrival"))
        arrivals = materialize_next_state(
            arrivals,
            candidates.groupBy("node").agg(
                earliest.alias("arrival"), improved.alias("improved")
            ),
        )
        edges = materialize_next_state(edges, _filter_candidate_edges(edges, arrivals))
    return arrivals.drop("improved")


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_lane: int = 20_000,
) -> DataFrame:
    """Return each `node` with its weighted PageRank `score`. `edges` has one row per node pair, with a `weight`.

    Dangling nodes distribute their score across all nodes. Each iteration is one join and one
    aggregation: edges are partitioned once and cached, so only scores are shuffled. Edges of
    high-degree nodes are salted into buckets of about `links_per_lane` to limit skew.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.select(col("source").alias("node"), "weight")
        .unionByName(
            edges.select(col("target").alias("node")), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.sum("weight").alias("sent"),
            (floor(count("weight") / links_per_lane) + 1).alias("lanes"),
        )
        .withColumn("jumps", when(col("sent").isNull(), 1.0).otherwise(1 - damping))
        .withColumn("id", monotonically_increasing_id())
    )
    node_count, teleport_sum = nodes.agg(count("*"), F.sum("jumps")).first()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    teleport_buckets = node_count // links_per_lane + 1
    teleport_node = literal_table(
        edges.sparkSession,
        [(_TELEPORT_NODE_ID, teleport_buckets, teleport_sum / node_count**2)],
        "id long, lanes long, score double",
    )
    scores = nodes.select(
        "id", "lanes", lit(1 / node_count).alias("score")
    ).unionByName(teleport_node)
    transitions = (
        _build_transitions(edges, nodes, damping, node_count, teleport_buckets)
        .repartition("id", "lane")
        .sortWithinPartitions("id", "lane")
    )
    transitions.persist()
    checkpoint = scores
    try:
        for iteration in range(1, iterations + 1):
            salted_scores = scores.select(
                "id", explode_salts(col("lanes")).alias("lane"), "score"
            )
            scores = (
                transitions.join(salted_scores, ["id", "lane"])
                .groupBy(col("to_id").alias("id"), col("to_lanes").alias("lanes"))
                .agg(F.sum(col("score") * col("share")).alias("score"))
            )
            if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                scores = checkpoint = materialize_next_state(checkpoint, scores)
    finally:
        transitions.unpersist()
    return nodes.join(scores, "id").select("node", "score")


def _filter_candidate_edges(edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Keep edges that are later than some newly improved arrival and earlier than their target's current arrival."""
    cannot_improve = (col("target") == col("node")) & (col("time") >= col("arrival"))
    later_edges = edges.where(
        col("time") > global_aggregate(arrivals.where("improved"), F.min("arrival"))
    )
    return later_edges.join(arrivals, cannot_improve, "left_anti")


def _compute_block_arrivals(edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Scan each block of edges in time order and return the `node` and `time` of its earliest arrivals."""

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrival_by_node = {}
        for batch in batches:
            for source, target, time, arrival in batch.itertuples(
                index=False, name=None
            ):
                if target not in arrival_by_node and (
                    arrival < time or arrival_by_node.get(source, time) < time
                ):
                    arrival_by_node[target] = time
        if arrival_by_node:
            yield pd.DataFrame(arrival_by_node.items(), columns=["node", "time"])

    return (
        edges.join(
            arrivals.select(col("node").alias("source"), "arrival"), "source", "left"
        )
        .repartitionByRange(BLOCK_COLUMN)
        .sortWithinPartitions("time")
        .select("source", "target", "time", "arrival")
        .mapInPandas(
            scan_partition,
            f"node {edges.schema['target'].dataType.simpleString()}, time double",
        )
    )


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float,
    node_count: int,
    teleport_buckets: int,
) -> DataFrame:
    """Return the fraction (`share`) of its score that node `id` contributes to node `to_id` per iteration.

    Random jumps are routed through a virtual teleport node, whose score is the amount each node will
    receive from them next. To keep it from lagging one iteration, each source also contributes directly
    to the teleport node for the part of its score that will teleport from its targets.
    """
    source_nodes = nodes.select(col("node").alias("source"), "id", "lanes", "sent")
    target_nodes = nodes.select("node", "id", "lanes", "jumps").toDF(
        "target", "to_id", "to_lanes", "jumps"
    )
    edge_transitions = (
        edges.join(source_nodes, "source")
        .join(target_nodes, "target")
        .withColumn("share", damping * col("weight") / col("sent"))
    )
    from_teleport = target_nodes.withColumns(
        {
            "id": lit(_TELEPORT_NODE_ID),
            "lanes": lit(teleport_buckets),
            "share": lit(1.0),
        }
    ).drop("target")
    to_nodes = materialize(
        edge_transitions.select(from_teleport.columns).unionByName(from_teleport)
    )
    to_teleport = to_nodes.groupBy("id", "lanes").agg(
        lit(_TELEPORT_NODE_ID).alias("to_id"),
        lit(teleport_buckets).alias("to_lanes"),
        (F.sum(col("share") * col("jumps")) / node_count).alias("share"),
    )
    transitions = to_nodes.drop("jumps").unionByName(to_teleport)
    return transitions.withColumn("lane", hash_salt("to_id", col("lanes"))).drop(
        "lanes"
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = "source", "target"
    return edges.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, choose the node with the lowest seeded hash among itself and its neighbours."""
    ranked_endpoints = (
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("leader")
        )
        for endpoint in ("source", "target")
    )
    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    mapping = representatives.select(
        col("node").alias(column), col("leader").alias("_next")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )
