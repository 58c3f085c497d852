import random

import pytest

from flowmart.operators import ledger
from flowmart.sources.tables import literal_table
from tests.support import session_settings, sorted_rows

MAX_BALANCE = 1000

DELTAS_BY_SCENARIO = {
    "never refused": [1, -1, 0],
    "runs dry": [-9, -5, -3, 4],
    "wanders between the bounds": list(range(-90, 91)),
    "hits the ceiling": [9, 7, -2],
    "refusals that change nothing": [2, -1, -5000, None],
    "steps that never merge": [-14, 7],
    "saves up for each withdrawal": [1, 2, 3, -100, -100],
}


def reference_apply_entries(entries):
    balances, results = {}, []
    for account, sequence, delta, opening_balance in entries:
        balance = balances.get(account, opening_balance)
        applied = delta is not None and 0 <= balance + delta <= MAX_BALANCE
        balances[account] = balance + delta if applied else balance
        results.append((sequence, applied, balances[account]))
    return results


def generate_entries(deltas):
    rng = random.Random(5)
    accounts = [rng.choice([5] * 30 + list(range(10))) for _ in range(1200)]
    return [
        (account, sequence, rng.choice(deltas), 303 + account)
        for sequence, account in enumerate(accounts)
    ]


def apply_entries_with_spark(spark, entries):
    df = literal_table(
        spark, entries[::-1], "account int, sequence int, delta int, opening int"
    )
    return sorted_rows(
        ledger.apply_ledger_entries(df, 0, MAX_BALANCE),
        "sequence",
        "applied",
        "balance",
    )


@pytest.mark.parametrize("pattern", DELTAS_BY_SCENARIO)
def test_account_split_across_partitions_matches_sequential_result(
    spark, many_blocks, pattern
):
    entries = generate_entries(DELTAS_BY_SCENARIO[pattern])
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert apply_entries_with_spark(spark, entries) == reference_apply_entries(
            entries
        )


@pytest.mark.parametrize(
    "pattern", ["never refused", "runs dry", "refusals that change nothing"]
)
def test_converges_in_few_passes_with_many_partitions(
    spark, many_blocks, monkeypatch, pattern
):
    post_calls = []
    original_post = ledger._post
    monkeypatch.setattr(
        ledger, "_post", lambda *args: post_calls.append(1) or original_post(*args)
    )
    entries = generate_entries(DELTAS_BY_SCENARIO[pattern])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert apply_entries_with_spark(spark, entries) == reference_apply_entries(
            entries
        )
    assert len(post_calls) <= 6


def test_replay_starts_at_first_out_of_bounds_entry(spark, monkeypatch):
    replayed_dfs, original_replay = [], ledger._replay
    monkeypatch.setattr(
        ledger,
        "_replay",
        lambda df, *bounds: replayed_dfs.append(df) or original_replay(df, *bounds),
    )
    entries = [
        (1, 0, -5, 5),
        (1, 1, None, 5),
        (2, 2, -3, 5),
        (2, 3, -3, 5),
        (2, 4, 1, 5),
    ]
    assert apply_entries_with_spark(spark, entries) == reference_apply_entries(entries)
    assert sorted_rows(replayed_dfs[0], "sequence", "opening") == [(3, 2), (4, 2)]
