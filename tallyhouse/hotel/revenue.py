"""Occupancy and revenue metrics for hotel management."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_day, truncate_to_month
from tallyhouse.functions.money import amount, total
from tallyhouse.hotel.pricing import get_billable_stays, nights
from tallyhouse.operators.subtotals import aggregate_grouping_sets

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000


def count_rooms_per_type(rates: DataFrame) -> DataFrame:
    """Count the rooms of each type as `rooms_total`."""
    return rates.groupBy("room_type").agg(F.count("*").alias("rooms_total"))


def occupancy(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute in-house bookings, distinct occupied rooms and revenue per night and room type.

    Each stay becomes an arrival and a departure event rather than one row per night, so long stays
    are no more expensive to process than short ones. Both windows have at most one row per calendar
    day in each partition.
    """
    stay_events = F.array(
        F.struct(truncate_to_day("entry_date").alias("day"), F.lit(1).alias("step")),
        F.struct(truncate_to_day("exit_date").alias("day"), F.lit(-1).alias("step")),
    )
    room_deltas = (
        bookings.filter(nights() > 0)
        .select("room_id", F.inline(stay_events))
        .groupBy("room_id", "day")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "in_room", F.sum("step").over(Window.partitionBy("room_id").orderBy("day"))
        )
    )
    is_occupied = F.col("in_room") > 0
    was_occupied = F.col("in_room") > F.col("step")
    room_type_deltas = (
        room_deltas.join(rates, "room_id")
        .groupBy("room_type", "day")
        .agg(
            F.sum("step").alias("bookings"),
            F.sum(is_occupied.cast("int") - was_occupied.cast("int")).alias("rooms"),
            F.sum(F.col("step") * F.col("day_price")).alias("revenue"),
        )
    )
    room_type_window = Window.partitionBy("room_type").orderBy("day")
    running_totals = room_type_deltas.select(
        "room_type",
        "day",
        F.date_sub(F.lead("day").over(room_type_window), 1).alias("last_night"),
        F.sum("bookings").over(room_type_window).alias("bookings_in_house"),
        F.sum("rooms").over(room_type_window).alias("rooms_occupied"),
        total(F.sum("revenue").over(room_type_window)).alias("revenue"),
    )
    return (
        running_totals.filter(F.col("bookings_in_house") > 0)
        .join(count_rooms_per_type(rates), "room_type")
        .select(
            F.explode(F.sequence("day", "last_night")).alias("night"),
            "room_type",
            "bookings_in_house",
            "rooms_occupied",
            "rooms_total",
            (F.col("rooms_occupied") / F.col("rooms_total")).alias("occupancy"),
            "revenue",
        )
    )


def build_monthly_rollup(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate stays, clients, nights and revenue by entry month and room type, with subtotals."""
    return aggregate_grouping_sets(
        get_billable_stays(bookings, rates).withColumn(
            "entry_month", truncate_to_month("entry_date")
        ),
        {
            "month_type": ["entry_month", "room_type"],
            "month": ["entry_month"],
            "total": [],
        },
        booking_count=F.count("booking_id"),
        client_count=F.count_distinct("client_id"),
        nights=F.sum("nights"),
        revenue=total(F.sum("cost")),
    )


def estimate_cost_quantiles(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of stay cost per room type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("cost", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        get_billable_stays(bookings, rates)
        .groupBy("room_type")
        .agg(
            F.count("*").alias("booking_count"),
            *[
                amount(estimates[index]).alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )
