"""Nightly room rates and stay costs.

Costs are computed from the current day price and never stored, so price changes apply
retroactively to past stays.
"""

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_crossed
from tallyhouse.functions.money import amount
from tallyhouse.functions.text import normalize_code, is_one_of
from tallyhouse.operators.intervals import IntervalColumns
from tallyhouse.operators.mutations import update_where

STAY_SPAN = IntervalColumns(
    id="booking_id", key="room_id", start="entry_date", end="exit_date"
)


def is_stay() -> Column:
    """Check whether a booking is a valid stay: both dates are set and entry is before exit."""
    return F.col("entry_date") < F.col("exit_date")


def nights() -> Column:
    """Count the nights between entry and exit: 0 for a same-day stay, null if a date is missing."""
    return days_crossed("entry_date", "exit_date")


def get_room_rates(rooms: DataFrame, structures: DataFrame) -> DataFrame:
    """Return the `day_price` and lowercased `room_type` of each room with a known structure."""
    prices = structures.select(
        "structure_id", normalize_code("room_type").alias("room_type"), "day_price"
    )
    return rooms.select("room_id", "structure_id").join(prices, "structure_id")


def get_rates_from_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Call `get_room_rates` on the `rooms` and `room_structures` source tables."""
    return get_room_rates(tables["rooms"], tables["room_structures"])


def with_cost(bookings: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Add the room rate, `nights` and the exact `cost`, which is null if either factor is null."""
    return bookings.join(rates, "room_id", how).withColumns(
        {"nights": nights(), "cost": F.col("day_price") * nights()}
    )


def get_billable_stays(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Return stays in rooms with a known rate, with their `cost`."""
    return with_cost(bookings.filter(is_stay()), rates, "inner")


def reprice(
    structures: DataFrame, room_types: Iterable[str], factor: Decimal
) -> DataFrame:
    """Return the structure table with `day_price` multiplied by `factor` for `room_types`."""
    is_selected_type = is_one_of("room_type", room_types)
    return update_where(
        structures, is_selected_type, {"day_price": F.col("day_price") * factor}
    )


def find_cost_changes(
    bookings: DataFrame,
    rooms: DataFrame,
    old_structures: DataFrame,
    new_structures: DataFrame,
) -> DataFrame:
    """Find bookings whose cost differs between two versions of the structure table."""
    old_prices = old_structures.select(
        "structure_id", F.col("day_price").alias("old_price")
    )
    new_prices = new_structures.select(
        "structure_id", F.col("day_price").alias("new_price")
    )
    price_changes = old_prices.join(new_prices, "structure_id").filter(
        F.col("old_price") != F.col("new_price")
    )
    return (
        bookings.filter(nights() != 0)
        .join(rooms.join(price_changes, "structure_id"), "room_id")
        .select(
            "booking_id",
            "structure_id",
            amount(F.col("old_price") * nights()).alias("old_cost"),
            amount(F.col("new_price") * nights()).alias("new_cost"),
        )
        .withColumn("cost_change", amount(F.col("new_cost") - F.col("old_cost")))
    )
