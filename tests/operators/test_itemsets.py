import random

import pytest

from tallyhouse.operators import itemsets
from tallyhouse.operators.itemsets import frequent_itemsets
from tests import brute_force
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("spread_out")


def mine(spark, baskets, min_count, **options):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(rows, "basket int, product bigint")
    return collect_tuples(
        frequent_itemsets(df, ["basket"], "product", min_count, **options)
    )


@pytest.mark.parametrize("wide", [0, 6, 100])
def test_itemsets_and_counts_are_exact_for_any_wide_basket_threshold(spark, wide):
    rng = random.Random(8)
    baskets = [
        rng.choices(range(14), range(14, 0, -1), k=rng.randint(1, 12))
        for _ in range(120)
    ]

    actual = mine(spark, baskets, 5, wide=wide)

    expected = brute_force.count_frequent_itemsets(baskets, 5)
    assert len(actual) == len(expected) and max(map(len, expected)) >= 5
    assert {tuple(items): count for items, count, _ in actual} == expected
    assert all(support == count / 120 for _, count, support in actual)


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    # Every item is frequent, and the two large baskets would each expand to 200 million pairs.
    all_items = range(20_000)
    baskets = [all_items, all_items, *[[item] for item in all_items], [4, 7, 9]]

    actual = {tuple(items): count for items, count, _ in mine(spark, baskets, 3)}

    assert actual == {(4, 7): 3, (4, 9): 3, (7, 9): 3, (4, 7, 9): 3}


@pytest.mark.parametrize("width", [100, 200])
def test_disjoint_wide_baskets_use_linear_space(spark, monkeypatch, width):
    # Two small baskets make each item frequent, so count-based pruning alone removes nothing.
    items = range(1, 100 * width + 1)
    baskets = [items[start::100] for start in range(100)] + [
        [0, item] for item in items
    ] * 2
    sizes, original_stored = [], itemsets._stored

    def store_and_record_size(paths_df):
        stored_df = original_stored(paths_df)
        sizes.append(stored_df.selectExpr("explode(rest)").count())
        return stored_df

    monkeypatch.setattr(itemsets, "_stored", store_and_record_size)
    assert mine(spark, baskets, 3) == []
    assert sum(sizes) == len(items)
