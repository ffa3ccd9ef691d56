"""Detection and resolution of double bookings, since no constraint prevents overlapping stays."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.hotel.pricing import STAY_SPAN, is_stay
from tallyhouse.operators.intervals import resolve_overlaps, find_overlaps, assign_slots
from tallyhouse.operators.joins import lookup


def find_overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Find all pairs of overlapping stays in the same room, with the lower booking id first."""
    stays = bookings.filter(is_stay()).drop("booking_placement_date")
    return find_overlaps(stays, STAY_SPAN).select(
        F.least("earlier.booking_id", "later.booking_id").alias("first_booking_id"),
        F.greatest("earlier.booking_id", "later.booking_id").alias("second_booking_id"),
        "earlier.room_id",
        F.col("later.entry_date").alias("overlap_start"),
        F.least("earlier.exit_date", "later.exit_date").alias("overlap_end"),
        (F.col("earlier.client_id") == F.col("later.client_id")).alias("same_client"),
    )


def settle_double_bookings(bookings: DataFrame) -> DataFrame:
    """Return whether each stay is kept and which displaces it; earlier bookings take priority."""
    return resolve_overlaps(bookings.filter(is_stay()), STAY_SPAN)


def reassign_rooms(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Assign each structure's stays to the minimum number of rooms with no overlaps."""
    stays = bookings.filter(is_stay()).join(rooms, "room_id")
    room_counts = rooms.groupBy("structure_id").agg(F.count("*").alias("rooms_owned"))
    slot_assignments = assign_slots(stays, replace(STAY_SPAN, key="structure_id"))
    return lookup(slot_assignments, room_counts, ["structure_id"]).select(
        "booking_id",
        "structure_id",
        F.col("slots_needed").alias("rooms_needed"),
        "rooms_owned",
        "slot",
    )
