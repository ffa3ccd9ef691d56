"""Replay of deposits and withdrawals against balances that must not be overdrawn.

Until a key's first rejected withdrawal, the balance is a running sum. After that, each rejection
affects all later balances. A hot key can still be replayed in parallel slices once each slice's
entry balance is known. To find these, slices are replayed speculatively with candidate balances.
Each trial yields the range of entry balances for which the same rows are applied, so chaining
trials with matching ranges gives exact balances. Low balances usually converge regardless of their
starting value, in which case two passes suffice. Otherwise, the remaining slices are replayed
sequentially from the last exact balance. Either way, a slice is replayed a bounded number of times.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import running_sum, with_running_measures
from tallyhouse.operators.slices import LAST_SLICE, SLICE, with_slices
from tallyhouse.sources.scratch import materialize

# A balance large enough to cover every withdrawal; its negation covers none.
_UNBOUNDED_BALANCE = 2**61

# Number of speculative passes over all unresolved slices, and slices per sequential pass after that.
_SPECULATIVE_PASSES = 3
SEQUENTIAL_REPLAY_SLICES = 16


class _ReplayAttempt(NamedTuple):
    """A slice to replay as part of a run that starts at slice `run` with balance `entry`."""

    key: int
    slice: int
    run: int
    entry: int


class _ReplayResult(NamedTuple):
    """A slice's net balance `change`, valid for entry balances from `lowest` to `highest`."""

    lowest: float
    highest: float
    change: int
    smallest_withdrawal: int

    def distance(self, balance: int) -> float:
        return max(self.lowest - balance, balance - self.highest, 0)

    def exit_balance(self, balance: int) -> int:
        """Return the exit balance: exact in range, else estimated modulo the smallest withdrawal."""
        clamped = min(max(balance, self.lowest), self.highest)
        return clamped + (balance - clamped) % self.smallest_withdrawal + self.change


def replay_without_overdraft(
    rows: DataFrame, key: str, order_by: Sequence[str], delta: str, opening_balance: str
) -> DataFrame:
    """Apply each key's `delta` values in order to `opening_balance`, adding `applied` and `balance`.

    A negative delta that would leave the balance below zero is skipped. `key`, `delta` and
    `opening_balance` must name non-null integer columns.
    """
    running_df = with_running_measures(
        rows, [key], order_by, balance=running_sum(delta)
    )
    balances_df = materialize(
        running_df.withColumn("balance", F.col("balance") + F.col(opening_balance))
    )
    sort_key = F.struct(*order_by)
    prior_balance = F.col("balance") - F.col(delta)
    first_rejections_df = (
        balances_df.filter((F.col(delta) < 0) & (F.col("balance") < 0))
        .groupBy(key)
        .agg(
            F.min(F.struct(sort_key.alias("at"), prior_balance.alias("balance"))).alias(
                "_refusal"
            )
        )
    )
    joined_df = lookup(balances_df, materialize(first_rejections_df), [key])
    needs_replay = (sort_key >= F.col("_refusal.at")).eqNullSafe(True)
    resolved_df = joined_df.filter(~needs_replay).withColumn("applied", F.lit(True))

    pending_df = joined_df.filter(needs_replay).select(
        *rows.columns, F.col("_refusal.balance").alias("_start")
    )
    sliced_df = materialize(with_slices(pending_df, [key], order_by))
    seeded_df = _with_attempts(
        sliced_df, key, _compute_entry_balances(sliced_df, key, order_by, delta), "left"
    )
    seeded_df = seeded_df.withColumns(
        {"_run": F.col(SLICE), "_entry": F.coalesce("_entry", "_start")}
    )
    columns = [*rows.columns, "applied", "balance"]
    return resolved_df.select(columns).union(
        _replay(seeded_df, key, order_by, delta).select(columns)
    )


def _compute_entry_balances(
    sliced_df: DataFrame, key: str, order_by: Sequence[str], delta: str
) -> list[_ReplayAttempt]:
    """Compute the exact entry balance of every slice except each key's first."""
    non_final_df = sliced_df.filter(F.col(SLICE) < F.col(LAST_SLICE))
    hot_keys = (
        non_final_df.groupBy(key).agg(F.max("_start"), F.max(LAST_SLICE)).collect()
    )
    pending = []
    for key_value, start_balance, last_slice in hot_keys:
        candidates = (
            (0, _UNBOUNDED_BALANCE)
            if start_balance >= 0
            else (0, _UNBOUNDED_BALANCE, -_UNBOUNDED_BALANCE)
        )
        pending.append(_ReplayAttempt(key_value, 0, 0, start_balance))
        pending += [
            _ReplayAttempt(key_value, n, n, balance)
            for n in range(1, last_slice)
            for balance in candidates
        ]

    trials: dict[tuple[int, int], list[_ReplayResult]] = defaultdict(list)
    entry_balances, pass_count = [], 0
    while pending:
        first_slice, last_slice = min(attempt.slice for attempt in pending), max(
            attempt.slice for attempt in pending
        )
        attempts_df = _with_attempts(
            non_final_df.filter(F.col(SLICE).between(first_slice, last_slice)),
            key,
            pending,
        )
        for key_value, index, trial in _run_trials(attempts_df, key, order_by, delta):
            trials[key_value, index].append(trial)
        pending, entry_balances, pass_count = [], [], pass_count + 1
        for key_value, balance, last_slice in hot_keys:
            unresolved = []
            for index in range(last_slice):
                if slice_trials := trials[key_value, index]:
                    closest = min(
                        slice_trials, key=lambda trial: trial.distance(balance)
                    )
                    if closest.distance(balance):
                        unresolved.append(
                            _ReplayAttempt(key_value, index, index, balance)
                        )
                    balance = closest.exit_balance(balance)
                entry_balances.append(
                    _ReplayAttempt(key_value, index + 1, index + 1, balance)
                )
            if unresolved and pass_count >= _SPECULATIVE_PASSES:
                exact_attempt = unresolved[0]
                run_slices = range(
                    exact_attempt.slice,
                    min(exact_attempt.slice + SEQUENTIAL_REPLAY_SLICES, last_slice),
                )
                unresolved = [
                    exact_attempt._replace(slice=index) for index in run_slices
                ]
            pending += unresolved
    return entry_balances


def _run_trials(
    attempts: DataFrame, key: str, order_by: Sequence[str], delta: str
) -> Iterator[tuple[int, int, _ReplayResult]]:
    applied = F.col("applied")
    balance = F.col("balance")
    amount = F.col(delta)
    projected_df = attempts.select(
        *dict.fromkeys([key, SLICE, "_run", "_entry", *order_by, delta])
    )
    summary_df = (
        _replay(projected_df, key, order_by, delta)
        .groupBy(key, SLICE, "_entry")
        .agg(
            F.min_by(
                balance - F.when(applied, amount).otherwise(0), F.struct(*order_by)
            ),
            F.min(F.when(applied & (amount < 0), balance)),
            F.min(F.when(~applied, -amount - balance)),
            F.zeroifnull(F.sum(F.when(applied, amount))),
            F.min(F.when(amount < 0, -amount)),
        )
    )
    for (
        key_value,
        index,
        _,
        entry_balance,
        min_headroom,
        min_shortfall,
        net_change,
        min_withdrawal,
    ) in summary_df.collect():
        lower_bound = (
            -math.inf if min_headroom is None else entry_balance - min_headroom
        )
        upper_bound = (
            math.inf if min_shortfall is None else entry_balance + min_shortfall - 1
        )
        yield key_value, index, _ReplayResult(
            lower_bound, upper_bound, net_change, min_withdrawal or 1
        )


def _replay(
    rows: DataFrame, key: str, order_by: Sequence[str], delta: str
) -> DataFrame:
    """Replay each run from its `_entry` balance, keeping one Arrow batch in memory at a time."""
    run_columns = [key, "_run", "_entry"]

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_run_key = None
        for batch in batches:
            *run_values, amounts = (
                batch[name].to_numpy().tolist() for name in (*run_columns, delta)
            )
            applied, balances = [], []
            for run_key, amount in zip(zip(*run_values), amounts):
                if run_key != current_run_key:
                    current_run_key, balance = run_key, run_key[-1]
                is_allowed = amount >= 0 or balance + amount >= 0
                if is_allowed:
                    balance += amount
                applied.append(is_allowed)
                balances.append(balance)
            batch = batch.append_column("applied", pa.array(applied, pa.bool_()))
            yield batch.append_column("balance", pa.array(balances, pa.int64()))

    sorted_df = rows.repartition(*run_columns).sortWithinPartitions(
        *run_columns, *order_by
    )
    return sorted_df.mapInArrow(
        replay_batches, f"{rows.schema.toDDL()}, applied boolean, balance bigint"
    )


def _with_attempts(
    sliced_df: DataFrame, key: str, attempts: list[_ReplayAttempt], how: str = "inner"
) -> DataFrame:
    """Broadcast-join each attempt's `_run` and `_entry` to its slice (at most three per slice)."""
    dtypes = {
        key: pa.int64(),
        SLICE: pa.int32(),
        "_run": pa.int32(),
        "_entry": pa.int64(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(dtypes, attempt)) for attempt in attempts], pa.schema(dtypes)
    )
    return sliced_df.join(
        F.broadcast(sliced_df.sparkSession.createDataFrame(table)), [key, SLICE], how
    )
