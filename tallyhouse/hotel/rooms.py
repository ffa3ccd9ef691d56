"""Room rates, availability and vacancy."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    current_time,
    days_crossed,
    date_sequence,
    timestamp_literal,
)
from tallyhouse.hotel.bookings import is_cancelled
from tallyhouse.hotel.pricing import STAY_SPAN, is_stay
from tallyhouse.operators.intervals import find_gaps
from tallyhouse.operators.joins import with_match_flag

CHECK_IN_HOUR = 14
CHECK_OUT_HOUR = 11


def build_rate_card(
    rooms: DataFrame, structures: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Join each room to its structure's type, price and size, and flag rooms with a booking."""
    room_details = rooms.join(structures, "structure_id", "left").select(
        "room_id",
        "floor_location",
        "room_type",
        "day_price",
        "number_of_occupants",
        (F.col("room_length").cast("bigint") * F.col("room_breadth")).alias(
            "floor_area"
        ),
    )
    return with_match_flag(room_details, bookings.select("room_id"), "has_booking")


def compute_availability(
    rooms: DataFrame, bookings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each room's availability status and whether it is occupied at `as_of`.

    The status uses only the booking with the latest entry date, so a future booking masks a
    current stay; `occupied_now` considers all bookings. The status is null when the latest
    booking has no exit date or ends exactly at `as_of`.
    """
    now = current_time(as_of)
    is_in_house = (F.col("entry_date") <= now) & (now < F.col("exit_date"))
    per_room = bookings.groupBy("room_id").agg(
        F.max(F.struct("entry_date", "booking_id", "exit_date")).alias("latest"),
        F.bool_or(is_in_house).alias("occupied"),
    )
    status = F.when(is_in_house, "Booked").when(
        is_cancelled() | (F.col("exit_date") != now), "Available"
    )
    return rooms.join(
        per_room.select("room_id", "latest.*", "occupied"), "room_id", "left"
    ).select(
        "room_id",
        F.col("booking_id").alias("latest_booking_id"),
        status.alias("availability_status"),
        F.coalesce("occupied", F.lit(False)).alias("occupied_now"),
    )


def free_rooms(
    rates: DataFrame, bookings: DataFrame, first_day: date, days: int, nights: int
) -> DataFrame:
    """Count rooms free for `nights` nights and find the cheapest, per arrival day and room type."""
    arrival_days = F.explode(date_sequence(first_day, days)).alias("arrival_day")
    midnight = F.col("arrival_day").cast("timestamp_ntz")
    check_in = midnight + F.expr(f"INTERVAL {CHECK_IN_HOUR} HOURS")
    check_out = midnight + F.expr(f"INTERVAL {nights} DAYS {CHECK_OUT_HOUR} HOURS")
    starts_before_cutoff = F.col("entry_date") < timestamp_literal(
        first_day + timedelta(days + nights)
    )
    blocked = (
        bookings.filter(
            is_stay()
            & starts_before_cutoff
            & (F.col("exit_date") > timestamp_literal(first_day))
        )
        .select("*", arrival_days)
        .filter((F.col("entry_date") < check_out) & (F.col("exit_date") > check_in))
        .groupBy("room_id")
        .agg(F.collect_set("arrival_day").alias("blocked_days"))  # at most `days` dates
    )
    is_free = ~F.array_contains("blocked_days", F.col("arrival_day")).eqNullSafe(True)
    # Pre-aggregate by price so that the (price, id) comparison runs on few rows.
    per_price = (
        rates.filter(F.col("day_price") > 0)
        .join(blocked, "room_id", "left")
        .select("*", arrival_days)
        .groupBy("arrival_day", "room_type", "day_price")
        .agg(
            F.count_if(is_free).alias("free"),
            F.min(F.when(is_free, F.col("room_id"))).alias("cheapest_room_id"),
        )
    )
    offer = F.when(F.col("free") > 0, F.struct("day_price", "cheapest_room_id"))
    return (
        per_price.groupBy("arrival_day", "room_type")
        .agg(F.sum("free").alias("free_rooms"), F.min(offer).alias("best"))
        .select(
            "arrival_day",
            "room_type",
            "free_rooms",
            "best.cheapest_room_id",
            "best.day_price",
        )
    )


def find_vacant_periods(rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each room's vacant periods between consecutive stays."""
    return (
        find_gaps(bookings.filter(is_stay()), STAY_SPAN)
        .join(rooms, "room_id", "left_semi")
        .withColumn("idle_nights", days_crossed("gap_start", "gap_end"))
    )
