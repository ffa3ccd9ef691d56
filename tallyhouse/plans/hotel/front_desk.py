"""Daily operational reports on bookings and rooms."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.hotel import billing, bookings, clashes, clients, history, rooms
from tallyhouse.hotel.pricing import get_rates_from_tables
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.sources.database import Database
from tallyhouse.sources.tables import SourceDir, SourceTables


def booking_ledger(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return every booking with its status at `as_of` and its total cost."""
    tables = SourceTables(spark, source_dir)
    return bookings.build_ledger(
        tables["bookings"], get_rates_from_tables(tables), as_of
    )


def arrivals_and_departures(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """List the day's check-ins, check-outs and continuing stays, with outstanding balances."""
    tables = SourceTables(spark, source_dir)
    return billing.build_daily_stay_report(
        tables["bookings"],
        tables["booking_payments"],
        get_rates_from_tables(tables),
        as_of.date(),
    )


def booking_lead_times(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return each booking's lead time from placement to arrival."""
    return bookings.compute_lead_times(SourceTables(spark, source_dir)["bookings"])


def latest_arrivals_top_k(
    spark: SparkSession, source_dir: SourceDir, count: int = 100
) -> DataFrame:
    """List the `count` bookings with the latest arrivals."""
    return bookings.get_latest_arrivals(
        SourceTables(spark, source_dir)["bookings"], count
    )


def booking_version_history(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Write each booking's version history, which updates would otherwise overwrite."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    versions = history.build_version_history(
        tables["bookings"], tables["booking_updates"]
    )
    with database.change() as change:
        change.replace("booking_history", versions)
    return database.read("booking_history")


def room_rate_card(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """List every room with its type, price and size, and whether it was ever booked."""
    tables = SourceTables(spark, source_dir)
    return rooms.build_rate_card(
        tables["rooms"], tables["room_structures"], tables["bookings"]
    )


def room_availability(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Report whether each room is booked or available at `as_of`."""
    tables = SourceTables(spark, source_dir)
    return rooms.compute_availability(tables["rooms"], tables["bookings"], as_of)


def free_rooms_for_stay(
    spark: SparkSession,
    source_dir: SourceDir,
    as_of: datetime = EXTRACT_TIME,
    days: int = 28,
    nights: int = 2,
) -> DataFrame:
    """Count the available rooms for each upcoming arrival date, and identify the cheapest."""
    tables = SourceTables(spark, source_dir)
    tomorrow = as_of.date() + timedelta(days=1)
    return rooms.free_rooms(
        get_rates_from_tables(tables), tables["bookings"], tomorrow, days, nights
    )


def room_idle_gaps(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find each room's vacant periods between stays."""
    tables = SourceTables(spark, source_dir)
    return rooms.find_vacant_periods(tables["rooms"], tables["bookings"])


def overlapping_bookings(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """List pairs of overlapping stays in the same room."""
    return clashes.find_overlapping_stays(SourceTables(spark, source_dir)["bookings"])


def resolve_double_bookings(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Resolve double bookings on a first-come, first-served basis."""
    return clashes.settle_double_bookings(SourceTables(spark, source_dir)["bookings"])


def repack_room_assignments(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Reassign stays to the fewest rooms of the same structure so that none overlap."""
    tables = SourceTables(spark, source_dir)
    return clashes.reassign_rooms(tables["bookings"], tables["rooms"])


def linked_contact_groups(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Group contacts linked by shared emails or phone numbers."""
    return clients.group_linked_contacts(SourceTables(spark, source_dir)["contacts"])
