"""Check that sketch-based reports stay within their error bounds."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.plans.hotel.management import approx_booking_cost_quantiles
from tallyhouse.plans.shop.marketing import approx_monthly_buyers
from tallyhouse.plans.shop.sales import approx_best_sellers
from tallyhouse.shop.products import estimate_best_sellers
from tests.support import at, collect_tuples, sql


@pytest.fixture(params=["large_sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def check_best_sellers(rows, exact_counts):
    total = sum(exact_counts.values())
    reported = {product for product, *_ in rows}
    assert {
        product for product, count in exact_counts.items() if count >= 0.001 * total
    } <= reported
    for product, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[product] >= 0.0008 * total
        assert abs(estimate - exact_counts[product]) <= 0.0002 * total


def test_best_sellers_within_error_bounds(spark, source):
    query = """
        SELECT product_id, count(DISTINCT order_id) FROM shop_orders
        WHERE product_id IS NOT NULL GROUP BY ALL
    """
    exact_counts = dict(collect_tuples(sql(source, query)))
    check_best_sellers(collect_tuples(approx_best_sellers(spark, source)), exact_counts)


@pytest.mark.usefixtures("spread_out")
def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    # Product n < 400 has 2n + 1 orders, which straddles the threshold; the others have one each.
    product_expr = "if(id < 160000, floor(sqrt(id)), id) AS product_id"
    orders = spark.range(600_000).selectExpr("id AS order_id", product_expr)
    exact_counts = Counter(product for _, product in collect_tuples(orders))
    check_best_sellers(
        collect_tuples(estimate_best_sellers(orders, 0.001)), exact_counts
    )


def test_cost_quantiles_within_error_bounds(spark, source):
    query = """
        SELECT lower(rtrim(room_type, ' ')), list(day_price * (exit_date::DATE - entry_date::DATE))
        FROM bookings JOIN rooms USING (room_id) JOIN room_structures USING (structure_id)
        WHERE entry_date < exit_date GROUP BY ALL
    """
    costs = {
        room_type: np.array(values)
        for room_type, values in collect_tuples(sql(source, query))
    }
    rows = collect_tuples(approx_booking_cost_quantiles(spark, source))

    assert {room_type: count for room_type, count, *_ in rows} == {
        k: len(v) for k, v in costs.items()
    }
    for room_type, _, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in costs[room_type]
            assert (costs[room_type] < estimate).mean() <= quantile + 0.005
            assert (costs[room_type] <= estimate).mean() >= quantile - 0.005


def test_monthly_buyers_within_error_bounds(spark, source):
    query = """
        SELECT year(order_date) * 12 + month(order_date), list(DISTINCT customer_id)
        FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
    """
    buyers = dict(collect_tuples(sql(source, query)))
    rows = collect_tuples(approx_monthly_buyers(spark, source))

    assert len(rows) == len(buyers)
    for month_start, *estimates in rows:
        month = month_start.year * 12 + month_start.month
        for window_months, estimate in zip((1, 3, 1_000), estimates):
            exact = len(
                set().union(
                    *(buyers.get(month - lag, []) for lag in range(window_months))
                )
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_three_month_window_includes_months_without_orders(spark, extract):
    days = ["2023-01-31", "2023-03-01", "2023-04-01"]
    source = extract(
        shop_orders=[(n, n, 1, 1, None, at(day), None) for n, day in enumerate(days)]
    )
    rows = sorted(collect_tuples(approx_monthly_buyers(spark, source)))
    assert [row[1:] for row in rows] == [(1, 1, 1), (1, 2, 2), (1, 2, 3)]
