import random
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import running
from tallyhouse.operators.slices import LAST_SLICE, SLICE, with_slices
from tallyhouse.sources.scratch import materialize
from tests.support import as_multiset, get_physical_plan, collect_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows (50% key 1, 20% null key) with tied times and many null values."""
    rng = random.Random(3)
    records = [
        (
            rng.choices([1, None, rng.randrange(2, 90)], [5, 2, 3])[0],
            rng.choice([None, 5, 5, 5, rng.randrange(50)]),
            row_id,
            rng.randrange(-9, 9) if rng.random() < 0.7 else None,
            row_id if rng.random() < 0.002 else None,
        )
        for row_id in range(4000)
    ]
    return spark.createDataFrame(
        records, "key int, time int, id int, value int, rare int"
    ).cache()


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_measures_match_native_window_functions(rows, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum("value").over(window)),
        F.row_number().over(window),
        F.max("rare").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.last("rare", ignorenulls=True).over(window),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    actual_df = running.with_running_measures(
        rows,
        keys,
        ["time", "id"],
        total=running.running_sum("value"),
        number=running.running_count(),
        highest=running.max_before("rare"),
        last=running.last_non_null("rare"),
        before=running.lag_value("value"),
        after=running.lead_value("value"),
    )
    assert as_multiset(actual_df) == as_multiset(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_input_is_evaluated_once_regardless_of_downstream_operations(spark, rows, keys):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def record_call(value):
        call_count.add(1)
        return value

    instrumented_df = materialize(rows).withColumn("value", record_call("value"))
    totals_df = running.with_running_measures(
        instrumented_df, keys, ["id"], total=running.running_sum("value")
    )
    assert collect_tuples(totals_df.filter("rare IS NOT NULL").select("time", "total"))
    assert call_count.value == rows.count()


def test_hot_key_is_split_evenly_and_other_keys_are_not_split(spark):
    df = spark.range(60_000).select("id", F.expr("if(id % 3 = 0, 0, id % 997) AS key"))
    sliced_df = with_slices(df, ["key"], ["id"], 60)
    slice_sizes = collect_tuples(sliced_df.groupBy("key", SLICE, LAST_SLICE).count())

    assert max(size for *_, size in slice_sizes) < 2_500
    assert all(
        index == last_index == 0
        for key, index, last_index, _ in slice_sizes
        if key != 0
    )


def test_slices_stay_ordered_with_large_slice_budget(spark):
    df = spark.range(50_000).selectExpr("id", "id % 2 AS key")
    sliced_df = with_slices(df, ["key"], ["id"], 4_000)
    indexes = [
        index
        for _, index in sorted(
            collect_tuples(sliced_df.filter("key = 0").select("id", SLICE))
        )
    ]
    assert indexes == sorted(indexes) and len(set(indexes)) > 20


def test_query_planning_is_fast_with_many_shuffle_partitions(rows, settings):
    settings({"spark.sql.shuffle.partitions": "2000"})
    start_time = time.monotonic()
    get_physical_plan(
        running.with_running_measures(
            rows, ["key"], ["id"], number=running.running_count()
        )
    )
    assert time.monotonic() - start_time < 15


def test_slices_do_not_depend_on_partitioning(rows):
    single_partition_df, multi_partition_df = (
        with_slices(rows.repartition(n), ["key"], ["time", "id"]) for n in (1, 7)
    )
    assert as_multiset(single_partition_df) == as_multiset(multi_partition_df)


def test_asof_join_matches_latest_record_at_or_before_event_time(spark):
    events_df = spark.createDataFrame(
        [(1, 4, 0), (1, 5, 1), (1, 9, 2), (2, 5, 3)], "key int, t int, n int"
    )
    history_df = spark.createDataFrame(
        [(1, 5, 1, "old"), (1, 5, 2, "tie"), (1, 9, 0, None), (1, 10, 3, "later")],
        "key int, since int, n int, state string",
    )
    joined_df = running.asof_join(
        events_df, history_df, "key", ["t", "n"], ["since", "n"], "entry"
    )

    assert as_multiset(
        joined_df.select("key", "t", "entry.n", "entry.state")
    ) == as_multiset(
        [(1, 4, None, None), (1, 5, 2, "tie"), (1, 9, 0, None), (2, 5, None, None)]
    )
