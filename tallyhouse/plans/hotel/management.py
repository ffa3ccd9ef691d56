"""Management reports on hotel occupancy, revenue and cancellations."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.hotel import cancellations, revenue
from tallyhouse.hotel.pricing import get_rates_from_tables
from tallyhouse.sources.tables import SourceDir, SourceTables


def nightly_occupancy(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Report occupancy and revenue for every night and room type."""
    tables = SourceTables(spark, source_dir)
    return revenue.occupancy(tables["bookings"], get_rates_from_tables(tables))


def room_revenue_rollup(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Aggregate stay revenue by month and room type, with subtotals."""
    tables = SourceTables(spark, source_dir)
    return revenue.build_monthly_rollup(
        tables["bookings"], get_rates_from_tables(tables)
    )


def approx_booking_cost_quantiles(
    spark: SparkSession, source_dir: SourceDir
) -> DataFrame:
    """Compute approximate quantiles of stay cost for each room type."""
    tables = SourceTables(spark, source_dir)
    return revenue.estimate_cost_quantiles(
        tables["bookings"], get_rates_from_tables(tables)
    )


def cancellation_rates(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Report cancellation rates per month and room type, with a breakdown by initiator."""
    tables = SourceTables(spark, source_dir)
    return cancellations.compute_monthly_cancellation_rates(
        tables["bookings"], tables["cancelled_bookings"], get_rates_from_tables(tables)
    )
