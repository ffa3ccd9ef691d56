"""Cancellation of overdue unpaid bookings and maintenance of the cancellation log."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import CANCELLATIONS
from tallyhouse.functions.dates import (
    truncate_to_day,
    days_crossed,
    truncate_to_month,
    is_on_or_before,
    timestamp_literal,
)
from tallyhouse.functions.text import is_one_of
from tallyhouse.hotel.bookings import is_cancelled
from tallyhouse.operators.mutations import update_by_keys


def find_due_unpaid_bookings(
    bookings: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Find bookings that start on or before `run_date` and have no payment row of any amount."""
    paid_ids = payments.select("booking_id").distinct()
    return bookings.filter(is_on_or_before("entry_date", run_date)).join(
        paid_ids, "booking_id", "left_anti"
    )


def build_reminder_list(
    bookings: DataFrame, payments: DataFrame, contacts: DataFrame, run_date: date
) -> DataFrame:
    """Return due, unpaid bookings with days overdue and the client's contact details."""
    clients = contacts.withColumnRenamed("contact_id", "client_id")
    return (
        find_due_unpaid_bookings(bookings, payments, run_date)
        .join(clients, "client_id", "left")
        .select(
            "booking_id",
            "room_id",
            "client_id",
            "entry_date",
            days_crossed("entry_date", F.lit(run_date)).alias("days_overdue"),
            "phone_number",
            "email_address",
        )
    )


def apply_cancellations(bookings: DataFrame, booking_ids: DataFrame) -> DataFrame:
    """Return the bookings table with entry and exit dates set to null for `booking_ids`."""
    assignments = {"entry_date": F.lit(None), "exit_date": F.lit(None)}
    return update_by_keys(bookings, booking_ids, assignments)


def get_cancelled_ids(updates: DataFrame) -> DataFrame:
    """Return ids of bookings cancelled by any update, even if another update restores the dates."""
    return updates.filter(is_cancelled()).select("booking_id").distinct()


def build_new_log_rows(
    booking_ids: DataFrame, cancellation_log: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Build a management-initiated cancellation log row for each booking not already logged."""
    unlogged_ids = booking_ids.join(cancellation_log, "booking_id", "left_anti")
    return CANCELLATIONS.conform(
        unlogged_ids.withColumn("initiator", F.lit("Management")), as_of
    )


def find_missed_cancellations(
    bookings: DataFrame, payments: DataFrame, start_date: date, last_run: datetime
) -> DataFrame:
    """Find the first daily run that would have cancelled each booking.

    Runs occur from `start_date` to `last_run`, at `last_run`'s time of day, and see only bookings
    and payments made by then; undated rows are always visible. A visible payment stays visible, so
    only the first run that finds a booking due can cancel it. This avoids replaying each day.
    """
    time_of_day = last_run - datetime.combine(last_run, datetime.min.time())
    placed_at = F.col("booking_placement_date")
    is_placed_after_run = (
        placed_at > truncate_to_day(placed_at).cast("timestamp_ntz") + time_of_day
    )
    first_visible_date = F.date_add(
        truncate_to_day(placed_at), is_placed_after_run.cast("int")
    )
    due_date = F.greatest(
        F.lit(start_date), truncate_to_day("entry_date"), first_visible_date
    )
    due_bookings = (
        bookings.filter(~is_cancelled())
        .withColumn("cancel_time", due_date.cast("timestamp_ntz") + time_of_day)
        .filter(F.col("cancel_time") <= timestamp_literal(last_run))
    )
    first_payments = payments.groupBy("booking_id").agg(
        F.min("date_of_payment").alias("paid_at"),
        F.bool_or(F.isnull("date_of_payment")).alias("undated"),
    )
    is_paid_on_time = F.col("undated") | (F.col("paid_at") <= F.col("cancel_time"))
    return (
        due_bookings.join(first_payments, "booking_id", "left")
        .filter(~is_paid_on_time.eqNullSafe(True))
        .select("booking_id", "cancel_time", "paid_at")
    )


def find_log_discrepancies(
    bookings: DataFrame, cancellation_log: DataFrame
) -> DataFrame:
    """Reconcile bookings with the cancellation log; return one row per booking and discrepancy."""
    joined = bookings.withColumn("booked", F.lit(True)).join(
        cancellation_log.withColumn("logged", F.lit(True)), "booking_id", "full"
    )
    is_booked = F.isnotnull("booked")
    is_logged = F.isnotnull("logged")
    findings = F.array(
        F.when(is_booked & is_cancelled() & ~is_logged, "not_logged"),
        F.when(is_logged & ~is_cancelled(), "still_live"),
        F.when(~is_booked, "unknown_booking"),
        F.when(is_cancelled() & F.isnotnull("exit_date"), "half_cleared"),
    )
    return joined.select(
        "booking_id", F.explode(findings).alias("finding"), "cancel_date"
    ).filter(F.isnotnull("finding"))


def compute_monthly_cancellation_rates(
    bookings: DataFrame, cancellation_log: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the cancellation rate and counts by initiator, per placement month and room type."""
    # Only cancelled bookings need the log, so most rows skip this join.
    bookings_with_initiator = (
        bookings.filter(is_cancelled())
        .join(cancellation_log.select("booking_id", "initiator"), "booking_id", "left")
        .unionByName(bookings.filter(~is_cancelled()), allowMissingColumns=True)
    )
    counts = (
        bookings_with_initiator.join(rates, "room_id", "left")
        .groupBy(
            truncate_to_month("booking_placement_date").alias("placement_month"),
            F.coalesce("room_type", F.lit("unknown")).alias("room_type"),
        )
        .agg(
            F.count("*").alias("booking_count"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.count_if(is_one_of("initiator", ["Clients"])).alias("by_clients"),
            F.count_if(is_one_of("initiator", ["Management"])).alias("by_management"),
        )
    )
    return counts.withColumns(
        {
            "by_other": F.col("cancelled")
            - F.col("by_clients")
            - F.col("by_management"),
            "cancel_rate": F.col("cancelled") / F.col("booking_count"),
        }
    )
