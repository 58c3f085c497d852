import random
from collections import Counter

import pytest

from flowmart.operators import allocation
from flowmart.sources.tables import literal_table
from tests.support import sorted_rows


def reference_allocate(requests, stock):
    remaining_stock, rejected = Counter(stock), []
    for request_id, request in enumerate(requests):
        if all(
            amount <= remaining_stock[resource] for resource, amount in request.items()
        ):
            remaining_stock.subtract(request)
        else:
            rejected.append((request_id,))
    return rejected


def refused(spark, requests, stock, block_claims):
    claims = [
        (request_id, resource, amount, stock[resource])
        for request_id, request in enumerate(requests)
        for resource, amount in request.items()
    ]
    df = literal_table(
        spark, claims, "request bigint, resource int, amount int, available int"
    )
    return sorted_rows(allocation.refused_requests(df, block_claims))


@pytest.fixture
def passes(monkeypatch):
    """Record the number of blocks in each replay pass."""
    block_counts = []
    original_replay = allocation._replay
    monkeypatch.setattr(
        allocation,
        "_replay",
        lambda claims, count: block_counts.append(count)
        or original_replay(claims, count),
    )
    return block_counts


@pytest.mark.parametrize("seed, block_claims", [(1, 10_000), (2, 60), (3, 8)])
def test_random_requests_match_sequential_allocation(
    spark, many_blocks, passes, seed, block_claims
):
    rng = random.Random(seed)
    stock = {resource: rng.randrange(25) for resource in range(20)} | {0: 150, 1: 10**6}
    requests = [
        {
            rng.choice([0] * 10 + list(stock)): rng.randint(1, 5)
            for _ in range(rng.randint(1, 3))
        }
        for _ in range(250)
    ]
    assert refused(spark, requests, stock, block_claims) == reference_allocate(
        requests, stock
    )
    assert passes[0] >= 300 / block_claims


def test_resolves_chain_of_dependent_requests(spark):
    requests = [{request_id: 1, request_id + 1: 1} for request_id in range(60)]
    stock = dict.fromkeys(range(61), 1)
    assert refused(spark, requests, stock, 60) == [
        (request_id,) for request_id in range(1, 60, 2)
    ]


def test_replays_independent_chains_in_parallel(spark, passes):
    requests = [
        {100 * chain + position: 1, 100 * chain + position + 1: 1}
        for position in range(12)
        for chain in range(100)
    ]
    stock = {resource: 1 for request in requests for resource in request}
    assert refused(spark, requests, stock, 300) == reference_allocate(requests, stock)
    assert len(passes) <= 3 and passes[1] > 5


def test_handles_requests_exceeding_block_size(spark):
    stock = dict.fromkeys(range(30), 2)
    requests = [
        dict.fromkeys(stock, 1),
        dict.fromkeys(stock, 2),
        {0: 1},
        {0: 1, 1: 1},
        {1: 1},
    ]
    assert (
        refused(spark, requests, stock, 10)
        == reference_allocate(requests, stock)
        == [(1,), (3,)]
    )
