"""Integration tests that run several jobs in sequence on one database, as in a daily schedule."""

from decimal import Decimal

from tallyhouse.plans.hotel.front_desk import booking_ledger
from tallyhouse.plans.loads.feeds import (
    intake_orders,
    intake_purchases,
    replenish_from_orders,
)
from tallyhouse.plans.loads.hotel import intake_bookings
from tallyhouse.plans.upkeep.bookings import (
    apply_booking_updates,
    daily_cancellation_sweep,
)
from tallyhouse.plans.upkeep.people import delete_customers_cascade
from tallyhouse.plans.upkeep.products import delete_products_restricted
from tallyhouse.sources.database import Database
from tests.support import at, as_multiset


def test_auto_cancelled_booking_stays_cancelled_after_feed_replay(
    spark, extract, target
):
    source = extract(
        rooms=[(1, 1, "Last-Floor")],
        contacts=[(1, None, None, None, None, None)],
        bookings=[(n, 1, 1, None, at("03-01"), at("03-02")) for n in (100, 103)],
        booking_updates=[(1, 100, 1, 1, at("01-27"), at("01-29"), at("01-20"))],
    )
    for day in ("01-28", "01-29"):
        intake_bookings(spark, source, target)
        apply_booking_updates(spark, source, target)
        result = daily_cancellation_sweep(spark, [target, source], target, at(day))
        assert result.filter("swept").count() == (day == "01-28")

    ledger = booking_ledger(spark, [target, source]).select(
        "booking_id", "booking_status"
    )
    assert as_multiset(ledger) == as_multiset([(100, "Cancelled"), (103, "Pending")])


def test_loads_remain_idempotent_after_maintenance_jobs(spark, extract, target):
    source = extract(
        customer_profiles=[(n, None, None, None, at("2021-01-01")) for n in (1, 2)],
        products=[(n, "Lamp", Decimal(3), 10) for n in (1, 2)],
        shop_orders=[
            (1, 1, 1, 4, None, at("2022-01-01"), None),
            (2, 2, 1, 5, None, at("01-01"), None),
        ],
        purchases=[(100, 1, 20, None), (101, 2, 7, None)],
    )
    for _ in range(2):
        intake_orders(spark, source, target)
        intake_purchases(spark, source, target)
        replenish_from_orders(spark, [target, source], target)
        delete_customers_cascade(spark, [target, source], target)
        delete_products_restricted(spark, [target, source], target)

    database = Database(spark, target)
    assert as_multiset(
        database.read("products").select("product_id", "quantity")
    ) == as_multiset([(1, 30)])
    assert as_multiset(database.read("shop_orders").select("order_id")) == as_multiset(
        [(2,)]
    )
    assert as_multiset(
        database.read("purchases").select("transaction_id", "product_id")
    ) == as_multiset([(100, 1), (101, None), (102, 1), (103, 1)])
