"""Test core business rules on small datasets against hand-calculated results as of 2024-01-28 10:30."""

from decimal import Decimal

import pytest

from tallyhouse.plans.hotel import accounts, front_desk
from tallyhouse.plans.loads.new_shop import load_shop_database
from tallyhouse.plans.shop import inventory, marketing, sales
from tallyhouse.plans.upkeep.bookings import daily_cancellation_sweep
from tallyhouse.sources.database import Database
from tests.support import at, as_multiset, collect_tuples, write_extract


def column(df, key_col, value_col):
    return dict(collect_tuples(df.select(key_col, value_col)))


@pytest.fixture(scope="module")
def hotel(tmp_path_factory):
    bookings = {
        100: (1, at("01-20 14:00"), at("01-23 11:00")),
        103: (1, at("01-27 14:00"), at("01-30 11:00")),
        106: (2, at("01-26 14:00"), at("01-29 11:00")),
        109: (2, at("02-10 14:00"), at("02-12 11:00")),
        112: (3, at("01-27 23:00"), at("01-28 10:30")),
        115: (4, None, None),
        118: (4, at("01-28 18:00"), at("01-28 22:00")),
        121: (5, at("01-25 14:00"), None),
    }
    payments = [
        (100, Decimal(100)),
        (100, Decimal(50)),
        (103, Decimal(200)),
        (112, None),
    ]
    return write_extract(
        tmp_path_factory.mktemp("hotel"),
        room_structures=[
            (0, "Double", Decimal("80.5"), 5, 4, 2, 1, "King", 1, 1, 1, 2, 1),
            (1, "Single", Decimal(50), 4, 3, 1, 1, "Twin", 1, 1, 1, 1, 1),
        ],
        rooms=[(room, room % 2, "First-Floor") for room in range(1, 7)],
        bookings=[
            (booking_id, room, 1, None, *dates)
            for booking_id, (room, *dates) in bookings.items()
        ],
        booking_payments=[
            (i, booking_id, 1, amount, None)
            for i, (booking_id, amount) in enumerate(payments)
        ],
    )


def test_booking_ledger_computes_status_and_cost(spark, hotel):
    ledger_df = front_desk.booking_ledger(spark, hotel)
    assert sorted(
        collect_tuples(
            ledger_df.select("booking_id", "booking_status", "booking_total_cost")
        )
    ) == [
        (100, "Done", 150),
        (103, "In-course", 150),
        (106, "In-course", 241.5),
        (109, "Pending", 161),
        (112, "In-course", 50),
        (115, "Cancelled", None),
        (118, "Pending", 0),
        (121, None, None),
    ]


def test_booking_status_depends_on_run_timestamp(spark, hotel):
    ledger_df = front_desk.booking_ledger(spark, hotel, at("02-10 14:00"))
    statuses = column(ledger_df, "booking_id", "booking_status")
    assert (statuses[103], statuses[109]) == ("Done", "In-course")


def test_future_booking_overrides_current_stay_in_room_availability(spark, hotel):
    assert sorted(collect_tuples(front_desk.room_availability(spark, hotel))) == [
        (1, 103, "Booked", True),
        (2, 109, "Available", True),
        (3, 112, None, False),
        (4, 118, "Available", False),
        (5, 121, None, False),
        (6, None, "Available", False),
    ]


def test_deficit_is_per_payment_and_balance_sums_all_payments(spark, hotel):
    deficits = column(
        accounts.payment_deficit(spark, hotel), "confirmation_id", "deficit"
    )
    balances = column(accounts.booking_balances(spark, hotel), "booking_id", "balance")
    assert deficits == {0: 50, 1: 100, 2: -50, 3: None}
    assert [balances[booking_id] for booking_id in (100, 103, 112, 115, 121)] == [
        0,
        -50,
        50,
        0,
        None,
    ]


def test_daily_sweep_cancels_unpaid_bookings_starting_by_end_of_day(spark, hotel):
    cancelled_df = daily_cancellation_sweep(spark, hotel).filter("swept")
    actual_df = cancelled_df.select(
        "booking_id", "entry_date", "exit_date", "initiator", "reason"
    )
    assert as_multiset(actual_df) == as_multiset(
        [(i, None, None, "Management", "Unpaid") for i in (106, 118, 121)]
    )


def test_order_is_in_transit_from_delivery_time_until_midnight(spark, extract):
    delivery_times = [at("01-28 18:00"), at("01-28 10:30"), at("01-27 23:59"), None]
    source = extract(
        shop_orders=[
            (i, 1, 1, 1, None, None, ts) for i, ts in enumerate(delivery_times)
        ]
    )
    statuses = column(sales.order_ledger(spark, source), "order_id", "order_status")
    assert statuses == {0: "Pending", 1: "In-Transit", 2: "Delivered", 3: "Delivered"}


def test_customer_age_uses_birth_year_only(spark, extract):
    source = extract(customer_profiles=[(1, None, "F", at("2000-12-31"), None)])
    assert marketing.customer_age(spark, source).first().current_age == 24


def test_inventory_jobs_handle_stockout_and_replenishment(spark, extract):
    orders = {1: (2, "01-01"), 2: (4, "01-02"), 3: (1, "01-03"), 4: (3, "01-05")}
    source = extract(
        products=[(9, "Lamp", Decimal(10), 5)],
        shop_orders=[
            (order_id, 1, 9, units, None, at(day), None)
            for order_id, (units, day) in orders.items()
        ],
        purchases=[(70, 9, 4, at("01-05")), (71, None, 50, at("01-01"))],
    )
    assert collect_tuples(inventory.stock_levels(spark, source)) == [(9, 5, 4, 10, -1)]
    assert as_multiset(inventory.stockout_periods(spark, source)) == as_multiset(
        [(9, 1, at("01-02"), at("01-05"), -2, 2), (9, 2, at("01-05"), None, -1, 1)]
    )
    assert as_multiset(inventory.fill_orders_from_stock(spark, source)) == as_multiset(
        [(1, 9, True, 3), (2, 9, False, 3), (3, 9, True, 2), (4, 9, True, 3)]
    )
    assert as_multiset(
        inventory.fifo_stock_allocation(spark, source).drop("product_id")
    ) == as_multiset(
        [
            (1, "opening", None, 2),
            (2, "opening", None, 3),
            (2, "purchase", 70, 1),
            (3, "purchase", 70, 1),
            (4, "purchase", 70, 2),
            (4, "unfilled", None, 1),
        ]
    )


def test_rfm_scores_skip_quintiles_after_large_tie(spark, extract):
    # Seven of ten customers tie for the lowest spend, so the next one falls in the fourth quintile.
    quantities = [1] * 7 + [2, 3, 4]
    source = extract(
        customer_profiles=[(i, None, None, None, None) for i in range(10)],
        products=[(1, "Lamp", Decimal(10), 0)],
        shop_orders=[
            (i, i, 1, quantity, None, at("01-01"), None)
            for i, quantity in enumerate(quantities)
        ],
    )
    scores_df = marketing.customer_rfm_scores(spark, source).select(
        "r_score", "f_score", "m_score"
    )
    assert as_multiset(scores_df) == as_multiset(
        [(1, 1, 1)] * 7 + [(1, 1, 4), (1, 1, 5), (1, 1, 5)]
    )


def test_shop_load_quarantines_rows_orphaned_by_size_limits(spark, extract, target):
    # All names and addresses are synthetic.
    birth_date = at("1980-02-29")
    source = extract(
        contacts=[
            (i, "Ada", None, "Bo", "555", "ada@example.test") for i in range(290)
        ],
        customer_profiles=[(i, i, "F", birth_date, None) for i in range(290)],
        region=[(0, "Aland")],
        nation=[(0, "North", 0)],
        customer=[(i, "1 Elm Row", 0, "Ville") for i in range(400)],
        part=[(i, "bolt") for i in range(80)],
        lineitem=[(i, i % 70, 9.5) for i in range(2_000)],
    )
    summary_df = load_shop_database(
        spark,
        source,
        target,
        max_derived=1,
        max_addresses=300,
        max_products=50,
        buyers=(200, 249),
    )
    assert collect_tuples(summary_df) == [
        ("customers", 291, 1, 291, None),
        ("addresses", 291, 1, 291, None),
        ("products", 50, 1, 50, sum(range(100, 150))),
        *[
            (table, 49, 100, 148, 98)
            for table in ("orders", "order_snapshot", "purchases")
        ],
    ]
    database = Database(spark, target)
    orphaned_addresses_df = database.read("customer_addresses_quarantine").select(
        "customer_id"
    )
    assert sorted(collect_tuples(orphaned_addresses_df)) == [
        (i,) for i in range(292, 301)
    ]
    assert column(
        database.read("shop_orders_quarantine"), "customer_id", "product_id"
    ) == {249: 51}
