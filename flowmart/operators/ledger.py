"""Bounded running balances that reject any entry that would take them out of range.

Until an account's first rejection, its balance is a running sum computed in the JVM. After that,
whether an entry is rejected depends on all earlier rejections, so the remaining entries are replayed.

Accounts are independent and processed in parallel. An account with many entries is split into
segments, which are also simulated in parallel, each from an estimated starting balance. A simulation
also yields a tolerance: how far the estimate can be off without changing which entries are applied.
Segments whose start shifts beyond it are rerun until each is known to start where the previous one ends.

This usually converges in a few passes, but in the worst case each pass resolves only one segment.
The look-ahead therefore shrinks with each pass, keeping the total work linear in the number of entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from flowmart.functions.numbers import null_to_zero, total
from flowmart.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_running_aggregates_over_blocks,
)
from flowmart.sources.tables import literal_table
from flowmart.sources.workspace import materialize, materialize_next_state

_INPUT_COLUMNS = ("account", "sequence", "delta", "opening")
_OUTPUT_COLUMNS = ("account", "sequence", "delta", "applied", "balance")
_MIN_LOOK_AHEAD = 3


@dataclass
class _AccountSegment:
    """One account's entries in one block, with their net sum, estimated starting balance and latest simulation."""

    account: int
    block: int
    opening: int
    net: int
    start: int = 0
    trial: Row | None = None

    def closing(self) -> tuple[int, bool]:
        """Return the segment's closing balance when starting from `start`, and whether it is exact."""
        if self.trial is None:
            return self.start + self.net, False
        sign, tolerance = (
            (1, self.trial.up)
            if self.start >= self.trial.start
            else (-1, self.trial.down)
        )
        shift = abs(self.start - self.trial.start)
        same_rejections = tolerance.margin is None or shift < tolerance.margin
        # Newly accepted entries offset the shift, and the remainder is capped by the headroom to the bound.
        closing_shift = min(
            shift if same_rejections else max(shift - tolerance.refused, 0),
            tolerance.room,
        )
        return (
            self.trial.closing + sign * closing_shift,
            same_rejections and shift <= tolerance.room,
        )


def apply_ledger_entries(entries: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Return each entry with an `applied` flag and the resulting `balance` in place of `opening`.

    `entries` has the integer columns `account`, `sequence` (unique within the account), `delta`, and
    `opening`, the account's balance before its first entry. Only `delta` is nullable; null deltas are rejected.
    """
    entries = entries.select(*(col(name).cast("bigint") for name in _INPUT_COLUMNS))
    blocks = materialize(assign_range_blocks(entries, ["account"], ["sequence"]))
    running_totals = with_running_aggregates_over_blocks(
        blocks, ["account"], ["sequence"], {"moved": col("delta")}
    )
    balances = materialize_next_state(
        blocks,
        running_totals.select(
            *_INPUT_COLUMNS,
            BLOCK_COLUMN,
            (col("opening") + col("moved")).alias("balance"),
        ),
    )
    previous_balance = (col("balance") - null_to_zero("delta")).alias("opening")
    out_of_range = balances.filter(~col("balance").between(lowest, highest))
    first_breaches = materialize(
        out_of_range.groupBy("account").agg(
            F.min(struct("sequence", previous_balance)).alias("breach")
        )
    )

    joined = balances.join(first_breaches, "account", "left")
    needs_replay = coalesce(col("sequence") >= col("breach.sequence"), lit(False))
    pre_breach_entries = joined.filter(~needs_replay).withColumn(
        "applied", col("delta").isNotNull()
    )
    replay_entries = materialize(
        joined.filter(needs_replay).select(
            *_INPUT_COLUMNS[:-1], "breach.opening", BLOCK_COLUMN
        )
    )
    return pre_breach_entries.select(*_OUTPUT_COLUMNS).union(
        _replay(replay_entries, lowest, highest).select(*_OUTPUT_COLUMNS)
    )


def _replay(blocks: DataFrame, lowest: int, highest: int) -> DataFrame:
    segments = _collect_boundary_segments(blocks)
    look_ahead = 2 * len(segments)
    while unresolved := _propagate_balances(segments, lowest, highest, look_ahead):
        unresolved_blocks = blocks.filter(
            col(BLOCK_COLUMN).isin([segment.block for segment in unresolved])
        )
        simulations = _simulate_segments(
            _with_start_balances(unresolved_blocks, unresolved, "inner"),
            lowest,
            highest,
        )
        for segment in unresolved:
            segment.trial = simulations[segment.account, segment.block]
        look_ahead = max(look_ahead * 2 // 3, _MIN_LOOK_AHEAD)
    return _post(_with_start_balances(blocks, segments, "left"), lowest, highest)


def _collect_boundary_segments(blocks: DataFrame) -> list[_AccountSegment]:
    """Collect the sorted segments of accounts that span blocks. Each block has at most two, one per boundary."""
    boundary_segments = (
        blocks.groupBy("account", BLOCK_COLUMN, "opening")
        .agg(total("delta").alias("net"))
        .withColumn("pieces", count("*").over(Window.partitionBy("account")))
        .filter(col("pieces") > 1)
        .drop("pieces")
    )
    return [_AccountSegment(*row) for row in sorted(boundary_segments.collect())]


def _propagate_balances(
    segments: Sequence[_AccountSegment], lowest: int, highest: int, look_ahead: int
) -> list[_AccountSegment]:
    """Set each segment's `start` to the estimated closing balance of the previous segment.

    Returns each account's first `look_ahead` segments whose closing balance is not known exactly.
    """
    to_simulate = []
    for _, (segment, *remaining) in groupby(segments, attrgetter("account")):
        segment.start, unresolved = segment.opening, []
        for next_segment in remaining:
            closing, is_exact = segment.closing()
            if not is_exact:
                unresolved.append(segment)
            next_segment.start = (
                closing if is_exact else min(max(closing, lowest), highest)
            )
            segment = next_segment
        to_simulate += unresolved[:look_ahead]
    return to_simulate


def _simulate_segments(
    entries: DataFrame, lowest: int, highest: int
) -> dict[tuple[int, int], Row]:
    """Simulate each segment and return its `start` and `closing` balances and its `up` and `down` tolerances."""
    balance = col("balance")
    applied = col("applied")
    attempted_balance = when(~applied, balance + col("delta"))

    def compute_tolerance(headroom: Column, overshoot: Column) -> Column:
        """Aggregate the applied entries' headroom, the smallest shift that undoes a rejection, and the rejected total."""
        return struct(
            coalesce(F.min(when(applied, headroom)), lit(highest - lowest)).alias(
                "room"
            ),
            F.min(when(overshoot > 0, overshoot)).alias("margin"),
            total(when(overshoot > 0, F.abs("delta"))).alias("refused"),
        )

    simulations = (
        _post(entries, lowest, highest)
        .groupBy("account", BLOCK_COLUMN, "start")
        .agg(
            max_by(balance, "sequence").alias("closing"),
            compute_tolerance(highest - balance, lowest - attempted_balance).alias(
                "up"
            ),
            compute_tolerance(balance - lowest, attempted_balance - highest).alias(
                "down"
            ),
        )
    )
    return {(row.account, row[BLOCK_COLUMN]): row for row in simulations.collect()}


def _with_start_balances(
    blocks: DataFrame, segments: Sequence[_AccountSegment], how: str
) -> DataFrame:
    rows = ((segment.account, segment.block, segment.start) for segment in segments)
    start_balances = literal_table(
        blocks.sparkSession, rows, f"account bigint, {BLOCK_COLUMN} int, start bigint"
    )
    return blocks.join(
        broadcast(start_balances), ["account", BLOCK_COLUMN], how
    ).withColumn("start", coalesce("start", "opening"))


def _post(entries: DataFrame, lowest: int, highest: int) -> DataFrame:
    def apply_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = current_account = balance = None
        for batch in batches:
            applied, balances = [], []
            columns = (
                batch[name].to_numpy().tolist()
                for name in (BLOCK_COLUMN, "account", "start")
            )
            for block, account, start, delta in zip(
                *columns, batch["delta"].to_pylist()
            ):
                if account != current_account or block != current_block:
                    current_block = block
                    current_account = account
                    balance = start
                can_apply = delta is not None and lowest <= balance + delta <= highest
                if can_apply:
                    balance += delta
                applied.append(can_apply)
                balances.append(balance)
            yield batch.append_column("applied", pa.array(applied)).append_column(
                "balance", pa.array(balances)
            )

    sorted_entries = entries.repartition("account", BLOCK_COLUMN).sortWithinPartitions(
        "account", "sequence"
    )
    return sorted_entries.mapInArrow(
        apply_entries, f"{entries.schema.toDDL()}, applied boolean, balance bigint"
    )
