"""Graph analysis of network traffic, with hosts as nodes and flows as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from flowmart.functions.flows import is_attack
from flowmart.functions.logic import present
from flowmart.operators.graphs import (
    connected_components,
    compute_earliest_arrivals,
    page_rank,
)
from flowmart.operators.relational import top_k


def attack_components(flows: DataFrame) -> DataFrame:
    """Group hosts into incidents, defined as the connected components of the attack graph."""
    return connected_components(
        _host_edges(flows.filter(is_attack()))
    ).withColumnRenamed("node", "host")


def attack_spread(flows: DataFrame, num_origins: int = 20) -> DataFrame:
    """Find the hosts reachable from the top attack sources through time-ordered attack paths."""
    attacks = _host_edges(flows.filter(is_attack() & present("stime")))
    top_sources = top_k(
        attacks.groupBy(col("source").alias("node")).count(),
        "count",
        ["node"],
        num_origins,
    )
    is_origin = col("arrival") == float("-inf")
    return compute_earliest_arrivals(attacks, top_sources).select(
        col("node").alias("host"),
        is_origin.alias("is_origin"),
        when(~is_origin, col("arrival")).alias("reached_stime"),
    )


def host_rank(flows: DataFrame, iterations: int = 20) -> DataFrame:
    """Score each host by PageRank, weighted by flow counts, to identify the most important targets."""
    edges = _host_edges(flows).filter(col("source") != col("target"))
    weighted_edges = edges.groupBy("source", "target").agg(count("*").alias("weight"))
    return page_rank(weighted_edges, iterations).withColumnRenamed("node", "host")


def _host_edges(flows: DataFrame) -> DataFrame:
    column_mapping = {"srcip": "source", "dstip": "target", "stime": "time"}
    return flows.filter(present("srcip", "dstip")).withColumnsRenamed(column_mapping)
