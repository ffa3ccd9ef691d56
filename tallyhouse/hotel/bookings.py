"""Booking status and front-desk reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    current_time,
    truncate_to_day,
    days_crossed,
    months_crossed,
    same_day,
    years_crossed,
)
from tallyhouse.functions.money import amount
from tallyhouse.hotel.pricing import with_cost
from tallyhouse.operators.ranking import top_rows


def is_cancelled() -> Column:
    """Check whether a booking is cancelled, i.e. soft-deleted by setting its entry date to null."""
    return F.col("entry_date").isNull()


def booking_status(as_of: datetime | None = None) -> Column:
    """Return Cancelled, Pending, In-course or Done; null for a started stay with no exit date."""
    now = current_time(as_of)
    return (
        F.when(is_cancelled(), "Cancelled")
        .when(now < F.col("entry_date"), "Pending")
        .when(now <= F.col("exit_date"), "In-course")
        .when(F.col("exit_date").isNotNull(), "Done")
    )


def build_ledger(
    bookings: DataFrame, rates: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return every booking with its status, nights, day price and total cost."""
    return with_cost(bookings, rates).select(
        *bookings.columns,
        booking_status(as_of).alias("booking_status"),
        "nights",
        "day_price",
        amount("cost").alias("booking_total_cost"),
    )


def compute_lead_times(bookings: DataFrame) -> DataFrame:
    """Count the day, month and year boundaries between booking placement and check-in."""
    date_cols = ("booking_placement_date", "entry_date")
    return bookings.filter(
        F.isnotnull(date_cols[0]) & F.isnotnull(date_cols[1])
    ).select(
        "booking_id",
        truncate_to_day("entry_date").alias("entry_day"),
        days_crossed(*date_cols).alias("lead_days"),
        months_crossed(*date_cols).alias("lead_months"),
        years_crossed(*date_cols).alias("lead_years"),
        same_day(*date_cols).alias("same_day"),
    )


def get_latest_arrivals(bookings: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` bookings with the latest entry dates; cancelled bookings rank last."""
    order_by = [F.desc_nulls_last("entry_date"), F.desc("booking_id")]
    return top_rows(bookings.drop("booking_placement_date"), order_by, limit)
