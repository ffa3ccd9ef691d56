"""Test that the shop streams minimize shuffles and handle messy rows correctly."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import session
from tallyhouse.sources.database import Change
from tallyhouse.streaming.runner import deduplicate_stream, rebind_to_session
from tallyhouse.streaming.shop import stream_daily_revenue, stream_stock_levels
from tests.support import at, as_multiset, get_physical_plan, collect_tuples

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
DAY = date(2024, 1, 5)
PEN = (1, "Pen", Decimal("2.5"), 100)


def order(order_id, product_id=1, quantity=1, means="card", placed="01-05 12:00"):
    return (order_id, 1, product_id, quantity, means, placed and at(placed), None)


@pytest.mark.parametrize(("limit", "by_product"), [("-1", 2), ("10m", 0)])
def test_daily_revenue_shuffles_only_for_price_join_and_aggregation(
    spark, extract, settings, monkeypatch, limit, by_product
):
    settings({BROADCAST_THRESHOLD_KEY: limit})
    plans, original_merge = [], Change.merge

    def capture_plan_and_merge(change, name, df, rule):
        plans.append(re.sub(r"#\d+L?", "", get_physical_plan(df)))
        original_merge(change, name, df, rule)

    monkeypatch.setattr(Change, "merge", capture_plan_and_merge)
    stream_daily_revenue(
        spark, extract(products=[PEN], shop_orders=[order(1)]), batches=1
    )

    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\), ENSURE", plans[0]
    )
    assert shuffle_keys == ["product_id"] * by_product + ["order_day, payment_means"]


def test_hash_join_session_splits_skewed_partitions_without_sorting(spark, settings):
    settings(
        {
            BROADCAST_THRESHOLD_KEY: "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    original_conf = spark.conf.getAll
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) key"
    )
    keys_df = spark.range(500).toDF("key")
    joined_df = rebind_to_session(
        skewed_df, session.build_hash_join_session(spark)
    ).join(keys_df, "key", "left")

    assert len(joined_df.collect()) == 60_000
    assert "ShuffledHashJoin(skew=true)" in get_physical_plan(joined_df)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_daily_revenue_handles_messy_orders_and_products(
    spark, extract, settings, limit
):
    settings({BROADCAST_THRESHOLD_KEY: limit})
    # Synthetic data: a product with a null price, a duplicate product, and invalid orders.
    duplicate_product = (3, "Ink", Decimal("0.0001"), 0)
    orders = [
        *[order(1, quantity=2), order(1, quantity=2), order(1, quantity=1)],
        *[order(None, means=None), order(None, means=None), order(2, means=" ")],
        *[order(3, 2, means="free"), order(4, 3, means="twice")],
        *[order(5, 9, means="lost"), order(6, 9), order(7, None), order(7)],
        *[order(8, quantity=0), order(9, quantity=None), order(10, placed=None)],
    ]
    source = extract(
        products=[PEN, (2, "Gift", None, 0), duplicate_product, duplicate_product],
        shop_orders=orders,
    )

    assert as_multiset(stream_daily_revenue(spark, source, batches=1)) == as_multiset(
        [
            (DAY, "card", 1, 2, 5),
            (DAY, "unknown", 2, 2, 5),
            (DAY, "free", 1, 1, 0),
            (DAY, "twice", 2, 2, Decimal("0.0002")),
        ]
    )


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_deduplication_state_persists_when_products_table_is_empty(
    spark, extract, settings, target, limit
):
    settings({BROADCAST_THRESHOLD_KEY: limit})
    assert not as_multiset(
        stream_daily_revenue(spark, extract(shop_orders=[order(1)]), target, batches=1)
    )

    updated_source = extract(
        products=[PEN], shop_orders=[order(1), order(2, quantity=4)]
    )
    revenue_df = stream_daily_revenue(spark, updated_source, target, batches=1)
    assert as_multiset(revenue_df) == as_multiset([(DAY, "card", 1, 4, 10)])


def test_rows_are_deduplicated_and_sorted_before_shuffle_by_id(spark, monkeypatch):
    input_rows = [
        (2, 10),
        (1, 11),
        (2, 12),
        (1, 13),
        (1, 10),
        (2, 12),
        (2, None),
        (1, None),
    ]
    input_df = spark.createDataFrame(input_rows, "units bigint, id bigint").coalesce(1)
    monkeypatch.setattr(type(input_df), "dropDuplicates", lambda df, subset: df)

    assert collect_tuples(deduplicate_stream(input_df, "id")) == [
        (1, 11),
        (1, 13),
        (2, 10),
        (2, 12),
        (2, None),
    ]


def test_stock_levels_handle_messy_orders_and_purchases(spark, extract):
    # Synthetic data: IDs that are null, duplicated with conflicting values, or present in both feeds.
    orders = [
        *[
            order(1, quantity=5),
            order(1, quantity=5),
            order(1, quantity=2),
            order(2, quantity=-1),
        ],
        *[
            order(None, quantity=3),
            order(None),
            order(3, None),
            order(3),
            order(4, 9),
            order(4),
        ],
        order(5, quantity=None),
    ]
    purchases = [
        (1, 1, 20, None),
        (1, 1, 10, None),
        (None, 1, 7, None),
        (2, None, 4, None),
    ]
    source = extract(
        products=[PEN, (2, "Ink", None, 6)], shop_orders=orders, purchases=purchases
    )

    stock_levels_df = stream_stock_levels(spark, source, batches=1)
    assert as_multiset(stock_levels_df) == as_multiset([(1, 27, 8, 119), (2, 0, 0, 6)])
