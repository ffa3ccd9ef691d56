"""Payment and accounts receivable reports."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.hotel import billing, cancellations, history
from tallyhouse.hotel.pricing import get_rates_from_tables
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.parents import read_parent_table
from tallyhouse.sources.tables import SourceDir, SourceTables


def payment_deficit(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return each payment with its booking's cost and the shortfall against that cost."""
    tables = SourceTables(spark, source_dir)
    return billing.compute_payment_deficits(
        tables["booking_payments"], tables["bookings"], get_rates_from_tables(tables)
    )


def booking_balances(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return the balance or refund due on each booking after all its instalments."""
    tables = SourceTables(spark, source_dir)
    return billing.compute_balances(
        tables["bookings"], tables["booking_payments"], get_rates_from_tables(tables)
    )


def receivables_aging(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each client's aged receivables for stays that have started."""
    tables = SourceTables(spark, source_dir)
    return billing.compute_aged_receivables(
        tables["bookings"],
        tables["booking_payments"],
        get_rates_from_tables(tables),
        as_of.date(),
    )


def client_statements(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Build every client's account statement, with a running balance."""
    tables = SourceTables(spark, source_dir)
    return billing.build_client_statements(
        tables["bookings"], tables["booking_payments"], get_rates_from_tables(tables)
    )


def double_charges(
    spark: SparkSession, source_dir: SourceDir, minutes: int = 10
) -> DataFrame:
    """Find payments that duplicate the previous one within `minutes` and may need a refund."""
    payments = SourceTables(spark, source_dir)["booking_payments"]
    return billing.find_duplicate_charges(payments, timedelta(minutes=minutes))


def payments_at_booking_version(
    spark: SparkSession, source_dir: SourceDir
) -> DataFrame:
    """Price each payment's booking using the version in effect at payment time."""
    tables = SourceTables(spark, source_dir)
    return history.join_payments_to_versions(
        tables["booking_payments"],
        tables["bookings"],
        tables["booking_updates"],
        get_rates_from_tables(tables),
    )


def due_unpaid_bookings(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """List unpaid bookings due for auto-cancellation at `as_of`, with client contact details."""
    tables = SourceTables(spark, source_dir)
    clients = read_parent_table(tables, "contacts")
    return cancellations.build_reminder_list(
        tables["bookings"], tables["booking_payments"], clients, as_of.date()
    )


def sweep_catch_up(
    spark: SparkSession,
    source_dir: SourceDir,
    as_of: datetime = EXTRACT_TIME,
    first_day: date = date(2023, 1, 1),
) -> DataFrame:
    """Find bookings that daily auto-cancellation would have cancelled if run from `first_day`."""
    tables = SourceTables(spark, source_dir)
    return cancellations.find_missed_cancellations(
        tables["bookings"], tables["booking_payments"], first_day, as_of
    )
