"""Compare exact jobs that cannot be expressed in SQL with brute-force reference implementations."""

from itertools import groupby

import pytest

from tallyhouse.plans.hotel import front_desk
from tallyhouse.plans.shop import inventory, sales
from tests import brute_force
from tests.support import as_multiset, collect_tuples, sql


@pytest.fixture(params=["sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def test_double_bookings_are_resolved_in_booking_order(spark, source):
    query = """
        SELECT booking_id, room_id, entry_date, exit_date FROM bookings WHERE entry_date < exit_date
    """
    expected = brute_force.settle(collect_tuples(sql(source, query)))
    assert as_multiset(
        front_desk.resolve_double_bookings(spark, source)
    ) == as_multiset(expected)


def test_repacked_stays_do_not_overlap_within_a_room(spark, source):
    query = """
        SELECT booking_id, structure_id, entry_date, exit_date
        FROM bookings JOIN rooms USING (room_id) WHERE entry_date < exit_date
    """
    stays = collect_tuples(sql(source, query))
    room_counts = dict(
        collect_tuples(
            sql(source, "SELECT structure_id, count(*) FROM rooms GROUP BY ALL")
        )
    )
    rows = front_desk.repack_room_assignments(spark, source).collect()

    assert as_multiset(
        [(r.booking_id, r.structure_id, r.rooms_owned) for r in rows]
    ) == as_multiset(
        [
            (booking, structure, room_counts[structure])
            for booking, structure, *_ in stays
        ]
    )
    brute_force.check_packing(
        stays, {r.booking_id: (r.rooms_needed, r.slot) for r in rows}
    )


def test_orders_are_filled_from_available_stock(spark, source):
    query = """
        SELECT product_id, quantity, id, change FROM (
            SELECT product_id, purchase_date AS moved_at, transaction_id AS id,
                quantity_purchased AS change
            FROM purchases WHERE quantity_purchased > 0
            UNION
            SELECT product_id, order_date, order_id, -product_quantity
            FROM shop_orders WHERE product_quantity > 0
        ) JOIN products USING (product_id)
        WHERE moved_at IS NOT NULL
        ORDER BY product_id, moved_at, change < 0, id
    """
    expected = []
    for (product, opening_stock), movements in groupby(
        collect_tuples(sql(source, query)), lambda row: row[:2]
    ):
        _, _, ids, deltas = zip(*movements)
        steps = zip(ids, deltas, brute_force.replay_balances(opening_stock, deltas))
        expected += [
            (order, product, *outcome) for order, delta, outcome in steps if delta < 0
        ]
    assert as_multiset(inventory.fill_orders_from_stock(spark, source)) == as_multiset(
        expected
    )


def test_finds_all_frequent_itemsets(spark, source):
    query = """
        SELECT list(product_id) FROM shop_orders
        WHERE product_quantity > 0
            AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
        GROUP BY customer_id, order_date
    """
    baskets = [basket for (basket,) in collect_tuples(sql(source, query))]
    expected = [
        (",".join(map(str, items)), len(items), count, count / len(baskets))
        for items, count in brute_force.count_frequent_itemsets(baskets, 10).items()
    ]
    assert expected and as_multiset(
        sales.frequent_product_sets(spark, source)
    ) == as_multiset(expected)
