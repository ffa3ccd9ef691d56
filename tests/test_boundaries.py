"""Boundary value tests for rules and reports, with hand-calculated expected results.

The as-of time is 2024-01-28 10:30.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.jobs import discover_jobs
from tests.support import at, as_multiset, collect_tuples

NOW = at("01-28 10:30")
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
MIN_AMOUNT = Decimal("0.0001")


def make_room_structure(number, price=10, room_type="Single", length=4):
    return number, room_type, Decimal(price), length, 3, 1, 1, "Twin", 1, 1, 1, 1, 1


def stay(number, entry, nights=1, client=1, room=1, placed=None):
    return number, room, client, placed, entry, entry + nights * DAY


def order(number, quantity=1, customer=1, means=None, placed=None, due=None):
    return number, customer, 1, quantity, means, placed, due


HOTEL = {"room_structures": [make_room_structure(1)], "rooms": [(1, 1, "Last-Floor")]}
LAMP = [(1, "Lamp", Decimal("2.5"), 0)]


@pytest.fixture
def check(spark, extract):
    """Return a helper that runs a job and compares space-separated columns to expected rows."""

    def assert_job_output(job_name, columns, expected, **tables):
        result_df = discover_jobs()[job_name](spark, extract(**tables))
        assert as_multiset(result_df.select(columns.split())) == as_multiset(expected)

    return assert_job_output


def test_amounts_must_be_positive_and_dates_strictly_ordered(check):
    check(
        "audit_row_checks",
        "table_name row_id",
        [
            ("room_structures", 1),
            ("booking_payments", 1),
            ("bookings", 1),
            ("shop_orders", 1),
        ],
        room_structures=[make_room_structure(1, 0), make_room_structure(2, MIN_AMOUNT)],
        booking_payments=[
            (n, 1, 1, amount, None) for n, amount in enumerate([None, 0, MIN_AMOUNT])
        ],
        bookings=[
            (n, 1, 1, None, NOW, end) for n, end in enumerate([None, NOW, NOW + TICK])
        ],
        shop_orders=[
            order(n, placed=NOW, due=t) for n, t in enumerate([None, NOW, NOW + TICK])
        ],
    )


def test_length_and_range_bounds_are_inclusive(check):
    boundary_orders = [
        order(n, quantity)
        for n, quantity in enumerate([32_767, 32_768, -32_768, -32_769])
    ]
    check(
        "audit_type_bounds",
        "column_name row_id max_found",
        [
            ("product_quantity", 1, 32_768),
            ("product_quantity", 3, -32_769),
            ("payment_means", 5, 21),
            ("room_length", 2, 256),
        ],
        shop_orders=[
            *boundary_orders,
            order(4, means="é" * 20 + "  "),
            order(5, means=" " + "é" * 20),
        ],
        room_structures=[
            make_room_structure(n, length=length)
            for n, length in enumerate([0, 255, 256])
        ],
    )


def test_allowed_values_ignore_only_case_and_trailing_spaces(check):
    expected = [("m", True), ("F ", True), (None, True), (" F", False), ("X", False)]
    profiles = [(n, None, gender, None, None) for n, (gender, _) in enumerate(expected)]
    check(
        "audit_allowed_values",
        "found_value allowed",
        expected,
        customer_profiles=profiles,
    )


def test_only_null_counts_as_missing_and_null_foreign_keys_are_not_orphans(check):
    contacts = [(1, "", None, None, " ", None)]
    check("audit_required_columns", "column_name", [("last_name",)], contacts=contacts)
    purchases = [(1, 1, 1, None), (2, None, 1, None), (3, 9, 1, None), (3, 9, 1, None)]
    tables = {"products": LAMP, "purchases": purchases}
    check("audit_foreign_keys", "missing_id row_count", [(9, 2)], **tables)
    check("audit_primary_keys", "key_value row_count", [(3, 2)], **tables)


def test_cancellation_sweep_cutoff_is_inclusive(check):
    cutoff = at("01-10 10:30")
    entry = at("01-10 23:00")
    check(
        "sweep_catch_up",
        "booking_id cancel_time",
        [(2, cutoff), (3, cutoff), (4, cutoff + DAY)],
        bookings=[
            stay(n, entry, placed=t)
            for n, t in enumerate([None, None, cutoff, cutoff + TICK], 1)
        ],
        booking_payments=[(1, 1, 1, None, cutoff), (2, 2, 1, None, cutoff + TICK)],
    )


def test_receivables_change_aging_bucket_after_30_and_90_days(check):
    ages = [-1, 0, 30, 31, 90, 91]
    check(
        "receivables_aging",
        "owed_0_30 owed_31_90 owed_over_90",
        [(20 + 40, 80 + 160, 320)],
        bookings=[
            stay(n, at("01-28 23:00") - age * DAY, 2**n) for n, age in enumerate(ages)
        ],
        **HOTEL,
    )


def test_double_charge_is_flagged_within_ten_minutes_of_previous_payment(check):
    gap = timedelta(minutes=10)
    times = [NOW, NOW + gap, NOW + 2 * gap + TICK]
    payments = [(n, 1, 1, Decimal(5), time) for n, time in enumerate(times)]
    columns = "confirmation_id previous_confirmation_id"
    check("double_charges", columns, [(1, 0)], booking_payments=payments * 2)


def test_balance_includes_charge_that_overflows_amount_column(check):
    check(
        "client_statements",
        "amount balance",
        [(None, 18 * 10**14), (-5, 18 * 10**14 - 5)],
        **HOTEL | {"room_structures": [make_room_structure(1, 9 * 10**14)]},
        bookings=[stay(1, at("01-01"), 2)],
        booking_payments=[(1, 1, 1, Decimal(5), NOW)],
    )


def test_room_revenue_is_attributed_to_entry_month_and_occupancy_to_each_night(check):
    tables = HOTEL | {
        "bookings": [stay(1, at("02-01") - TICK, 2), stay(2, at("02-01"))]
    }
    months = [(date(2024, 1, 1), 1, 20), (date(2024, 2, 1), 1, 10)]
    columns = "entry_month client_count revenue"
    check("room_revenue_rollup", columns, [*months, *months, (None, 1, 30)], **tables)
    nights = [(date(2024, 1, 31), 1, 1, 10), (date(2024, 2, 1), 2, 1, 20)]
    check(
        "nightly_occupancy",
        "night bookings_in_house rooms_occupied revenue",
        nights,
        **tables,
    )


def test_shop_revenue_attributes_each_order_to_one_age_band_and_address(check):
    tables = {
        "products": LAMP,
        "shop_orders": [
            order(1, 2),
            order(1, 2),
            order(2, 4, customer=2),
            order(3, -1),
        ],
        "customer_profiles": [
            (1, None, "f ", at("1995-01-01"), None),
            (2, None, "F", at("1994-12-31"), None),
        ],
        "customer_addresses": [(1, "", "", "south", "b"), (1, "", "", "west", "a")],
    }
    age_bands = [("0-29", 5), ("30-44", 10), ("all", 15)]
    expected = [(gender, *band) for band in age_bands for gender in ("F", "all")]
    check("revenue_by_age_and_gender", "gender age_band revenue", expected, **tables)
    regional_totals = [
        ("a", "west", 5),
        ("a", None, 5),
        ("unknown", "unknown", 10),
        ("unknown", None, 10),
    ]
    columns = "country_name state_name revenue"
    check(
        "revenue_by_geography", columns, [*regional_totals, (None, None, 15)], **tables
    )


def test_order_is_in_transit_from_delivery_time_until_midnight(check):
    delivery_times = [NOW + TICK, NOW, at("01-28"), at("01-28") - TICK, None]
    statuses = ["Pending", "In-Transit", "In-Transit", "Delivered", "Delivered"]
    check(
        "order_ledger",
        "order_id order_status order_cost",
        [(n, status, 5) for n, status in enumerate(statuses)],
        products=LAMP,
        shop_orders=[order(n, 2, due=time) for n, time in enumerate(delivery_times)],
    )


def test_arrivals_and_departures_cover_one_calendar_day(check):
    today = at("01-28")
    entry_times = [today - DAY - TICK, today - DAY, today + DAY - TICK, today + DAY]
    check(
        "arrivals_and_departures",
        "booking_id movement balance",
        [
            (1, "departure", 6),
            (2, "arrival", 10),
            (4, "stayover", 20),
            (5, "day_use", 0),
        ],
        bookings=[
            *map(stay, range(4), entry_times),
            stay(4, today - TICK, 2),
            stay(5, today, 0.5),
        ],
        booking_payments=[(1, 1, 1, Decimal(4), None)],
        **HOTEL,
    )


def test_cancelled_booking_still_restricts_room_and_structure_deletion(check):
    check(
        "delete_rooms_restricted",
        "row_id outcome",
        [(1, "refused"), (2, "deleted"), (11, "refused"), (12, "deleted")],
        room_structures=[make_room_structure(11), make_room_structure(12)],
        rooms=[(1, 11, ""), (2, 12, "")],
        bookings=[(1, 1, 1, None, None, None)],
    )


def test_customer_renumbering_sorts_null_dates_first_and_clears_orphaned_ids(check):
    check(
        "renumber_customers_cascade",
        "row_id old_customer_id new_customer_id",
        [(9, 9, 1), (5, 5, 2), (7, 7, 3), (100, 7, 3), (101, 1, None)],
        customer_profiles=[
            (n, None, None, None, t) for n, t in [(7, NOW), (5, NOW), (9, None)]
        ],
        shop_orders=[order(100, customer=7), order(101, customer=1)],
    )


def test_delivery_prediction_reflects_long_product_lead_time(spark, extract):
    order_time = at("2023-03-01")
    orders = [
        (n, 1, n % 2, 1, None, order_time, order_time + [3, 120][n % 2] * DAY)
        for n in range(60)
    ]
    source_dir = extract(shop_orders=[*orders, order(99, placed=NOW)])
    predicted = (
        discover_jobs()["predict_delivery_days"](spark, source_dir)
        .first()
        .predicted_days
    )
    assert predicted == pytest.approx(120, abs=3)


def test_occupancy_forecast_uses_older_history(spark, extract):
    def run_forecast(*stays):
        result_df = discover_jobs()["forecast_occupancy"](
            spark, extract(**HOTEL, bookings=list(stays))
        )
        return collect_tuples(result_df.orderBy("night").select("forecast_rooms"))

    first_stay = stay(1, at("2023-08-01"))
    recent_stay = stay(2, at("2023-12-10"), 10)
    assert run_forecast(first_stay, recent_stay) != run_forecast(
        first_stay, recent_stay, stay(3, at("2023-10-01"), 20)
    )
