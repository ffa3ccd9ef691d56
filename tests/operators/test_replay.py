import random

import pytest

from tallyhouse.operators import replay
from tallyhouse.operators.slices import SLICES_PER_PARTITION
from tests import brute_force
from tests.support import as_multiset

PATTERNS = {
    "usually short": (5, [-1, -2, -3, -7, -1, 9]),
    "never short": (10**12, [-1, -2, 5]),
    "deep in debt": (-4_000, [-1, -2, 9]),
    "nothing comes in": (1_001, [-2, -4, -6]),
    "sold in dozens": (7, [-12, -12, -24, 5, 19]),
    "rare huge rows": (0, [-1, -2, -3, 4] * 60 + [-30_000, 900]),
}


@pytest.mark.parametrize("pattern", PATTERNS)
def test_hot_key_replay_matches_brute_force_in_bounded_passes(
    spark, monkeypatch, settings, pattern
):
    settings({"spark.sql.shuffle.partitions": "8"})
    opening_balance, delta_choices = PATTERNS[pattern]
    rng = random.Random(11)
    rows, expected = [], []
    for key, row_count in [(0, 3_000), (1, 600), (2, 30), (3, 1)]:
        deltas = rng.choices(delta_choices, k=row_count)
        steps = brute_force.replay_balances(opening_balance, deltas)
        rows += [
            (key, position, delta, opening_balance)
            for position, delta in enumerate(deltas)
        ]
        expected += [(key, position, *step) for position, step in enumerate(steps)]
    passes = []
    original_run_trials = replay._run_trials
    monkeypatch.setattr(
        replay,
        "_run_trials",
        lambda *args: passes.append(args) or original_run_trials(*args),
    )

    df = spark.createDataFrame(
        rows, "key bigint, position int, delta bigint, opening bigint"
    )
    replayed_df = replay.replay_without_overdraft(
        df, "key", ["position"], "delta", "opening"
    )

    assert as_multiset(replayed_df.drop("delta", "opening")) == as_multiset(expected)
    assert len(passes) in ([0] if pattern == "never short" else range(1, 7))


@pytest.fixture
def replayed_rows(monkeypatch):
    """Record the number of rows each replay call sends to Python workers."""
    row_counts, original_replay = [], replay._replay
    monkeypatch.setattr(
        replay,
        "_replay",
        lambda *args: row_counts.append(args[0].count()) or original_replay(*args),
    )
    return row_counts


def check_single_key_replay(spark, opening_balance, deltas):
    rows = [
        (0, position, delta, opening_balance) for position, delta in enumerate(deltas)
    ]
    df = spark.createDataFrame(
        rows, "key bigint, position int, delta bigint, opening bigint"
    )
    replayed_df = replay.replay_without_overdraft(
        df, "key", ["position"], "delta", "opening"
    )
    expected = [
        (n, *step)
        for n, step in enumerate(brute_force.replay_balances(opening_balance, deltas))
    ]
    assert as_multiset(
        replayed_df.select("position", "applied", "balance")
    ) == as_multiset(expected)


@pytest.mark.parametrize("slices", [16, 64])
def test_replay_scales_linearly_with_large_mixed_sign_deltas(
    spark, settings, replayed_rows, slices
):
    settings({"spark.sql.shuffle.partitions": str(slices // SLICES_PER_PARTITION)})
    rng = random.Random(3)
    deltas = [
        rng.choice([-1, -1, 1]) * rng.randrange(20_000, 30_000)
        for _ in range(50 * slices)
    ]
    check_single_key_replay(spark, 0, deltas)
    assert sum(replayed_rows) <= 6 * len(deltas)


def test_rows_before_first_rejection_skip_python(spark, replayed_rows):
    check_single_key_replay(spark, 990, [-1] * 1_000)
    assert replayed_rows == [10]
