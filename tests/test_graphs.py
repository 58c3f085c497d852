import random
from collections import Counter

import pytest

from flowmart.network import queries
from flowmart.operators.graphs import (
    connected_components,
    compute_earliest_arrivals,
    page_rank,
)
from flowmart.sources.tables import literal_table
from tests.support import rows, sorted_rows, sql_rows


def reference_page_rank(edges, iterations):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(node + 1, node) for node in range(199)]
    star = [(1050, leaf) for leaf in range(1000, 1100)]
    edges_df = literal_table(
        spark, [*chain, *star, *star, (5000, 5000)], "source int, target int"
    )
    expected = [(node, 0, 200) for node in range(200)] + [
        (node, 1000, 100) for node in range(1000, 1100)
    ]
    assert sorted_rows(connected_components(edges_df)) == [*expected, (5000, 5000, 1)]


def test_earlier_arrival_via_longer_path_extends_reachability(spark, many_blocks):
    edges = [
        ("origin", "late", 9.0),
        ("origin", "a", 1.0),
        ("a", "b", 2.0),
        ("b", "late", 3.0),
        ("late", "beyond", 4.0),
        ("beyond", "same instant", 4.0),
        ("a", "origin", 5.0),
        ("stranger", "a", 0.0),
    ]
    df = literal_table(spark, edges, "source string, target string, time double")
    arrivals_df = compute_earliest_arrivals(
        df, literal_table(spark, [("origin",)], "node string")
    )
    assert dict(rows(arrivals_df)) == {
        "origin": float("-inf"),
        "a": 1,
        "b": 2,
        "late": 3,
        "beyond": 4,
    }


def test_earliest_arrivals_on_long_chain_with_random_edges(spark, many_blocks):
    rng = random.Random(4)
    edges = [(node, node + 1, float(node)) for node in range(3000)]
    edges += [
        (rng.randrange(3300), rng.randrange(3000, 3300), float(rng.randrange(30) * 100))
        for _ in range(2000)
    ]
    expected = {0: float("-inf")}
    for source, target, time in sorted(edges, key=lambda edge: edge[2]):
        if expected.get(source, time) < time:
            expected.setdefault(target, time)

    df = literal_table(spark, edges, "source int, target int, time double")
    assert (
        dict(
            rows(
                compute_earliest_arrivals(df, literal_table(spark, [(0,)], "node int"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_salted_hub_matches_reference(spark, iterations):
    rng = random.Random(2)
    pairs = {
        (rng.choice([0, rng.randrange(25)]), rng.randrange(1, 40)) for _ in range(150)
    }
    edges = [(source, target, rng.randint(1, 9)) for source, target in sorted(pairs)]
    df = literal_table(spark, edges, "source int, target int, weight bigint")
    scores = dict(rows(page_rank(df, iterations, links_per_lane=4)))
    assert scores == pytest.approx(reference_page_rank(edges, iterations), rel=1e-12)


def test_host_rank_matches_reference_page_rank(spark, folder):
    edges = sql_rows(
        folder,
        "SELECT srcip, dstip, count(*) FROM network_traffic WHERE srcip <> dstip GROUP BY ALL",
    )
    scores = dict(rows(queries.host_rank(spark, folder)))
    assert scores == pytest.approx(reference_page_rank(edges, 20), rel=1e-10)
    assert sum(scores.values()) == pytest.approx(1)
