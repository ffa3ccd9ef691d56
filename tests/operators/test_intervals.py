import random
from itertools import combinations
from unittest.mock import Mock

import pytest

from tallyhouse.operators import intervals
from tallyhouse.operators.intervals import IntervalColumns
from tests import brute_force
from tests.support import as_multiset, collect_tuples

pytestmark = pytest.mark.usefixtures("spread_out")

INTERVAL_COLUMNS = IntervalColumns("number", "room", "since", "until")


def crowded():
    """Return skewed intervals, half in one room, lasting from one unit to nearly the full range."""
    rng = random.Random(5)
    rows = []
    for interval_id in rng.sample(range(5_000), 900):
        start = rng.randrange(1_500)
        length = rng.choices([1, 4, 9, 1_400], [30, 30, 30, 1])[0]
        rows.append(
            (interval_id, rng.choice([0, rng.randrange(1, 9)]), start, start + length)
        )
    return rows


def chain():
    """Return intervals where only neighbours overlap, so each outcome depends on the previous."""
    return [
        (interval_id, 0, 2 * interval_id, 2 * interval_id + 3)
        for interval_id in range(700)
    ]


def make_intervals_df(spark, rows):
    return spark.createDataFrame(
        rows, "number bigint, room bigint, since bigint, until bigint"
    )


def test_find_overlaps_matches_pairwise_comparison(spark):
    rows = crowded()
    expected = [
        frozenset((a[0], b[0]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]
    ]
    overlaps_df = intervals.find_overlaps(
        make_intervals_df(spark, rows), INTERVAL_COLUMNS
    ).select("earlier.number", "later.number")
    assert sorted(map(sorted, collect_tuples(overlaps_df))) == sorted(
        map(sorted, expected)
    )


def test_find_gaps_skips_adjacent_and_nested_intervals(spark):
    rows = [(1, 0, 0, 10), (2, 0, 2, 3), (3, 0, 5, 6), (4, 0, 10, 11), (5, 0, 14, 15)]
    rows += [(6, 1, 12, 13)]
    assert collect_tuples(
        intervals.find_gaps(make_intervals_df(spark, rows), INTERVAL_COLUMNS)
    ) == [(0, 11, 14)]


@pytest.mark.parametrize("rows", [crowded, chain])
@pytest.mark.parametrize("rows_per_pass", [120, 10_000])
def test_resolve_overlaps_matches_sequential_processing(spark, rows, rows_per_pass):
    resolved_df = intervals.resolve_overlaps(
        make_intervals_df(spark, rows()), INTERVAL_COLUMNS, rows_per_pass
    )
    assert as_multiset(resolved_df) == as_multiset(brute_force.settle(rows()))


def test_hot_key_with_independent_conflicts_takes_two_passes(spark, monkeypatch):
    rows = [(n, 0, n // 3 * 10 + n % 3, n // 3 * 10 + 10) for n in range(900)]
    pass_spy = Mock(wraps=intervals._settle_first_slices)
    monkeypatch.setattr(intervals, "_settle_first_slices", pass_spy)

    resolved_df = intervals.resolve_overlaps(
        make_intervals_df(spark, rows), INTERVAL_COLUMNS, 50
    )
    assert as_multiset(resolved_df) == as_multiset(brute_force.settle(rows))
    assert pass_spy.call_count == 2


@pytest.mark.parametrize("rows", [crowded, chain])
def test_slot_assignment_is_valid_and_minimal(spark, rows):
    assignments = collect_tuples(
        intervals.assign_slots(make_intervals_df(spark, rows()), INTERVAL_COLUMNS)
    )
    assert len(assignments) == len(rows())
    brute_force.check_packing(
        rows(), {interval_id: rest for interval_id, _, *rest in assignments}
    )


@pytest.mark.parametrize("slices", [16, 64])
def test_chained_overlaps_scale_linearly_and_disjoint_intervals_skip_python(
    spark, settings, monkeypatch, slices
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    monkeypatch.setattr(intervals, "slice_budget", lambda df: slices)
    chained = [(n, 0, 2 * n, 2 * n + 3) for n in range(40 * slices)]
    disjoint = [(-n, 1, n, n + 1) for n in range(1, 2 * len(chained))]
    python_row_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(spark.range(0)).mapInArrow

    def record_batch_size(batch):
        python_row_count.add(len(batch))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", map_in_arrow_spy)
    resolved_df = intervals.resolve_overlaps(
        make_intervals_df(spark, chained + disjoint), INTERVAL_COLUMNS, 40
    )
    assert as_multiset(resolved_df) == as_multiset(
        brute_force.settle(chained + disjoint)
    )
    assert python_row_count.value <= 6 * len(chained)
