"""The hotel's end-of-day job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.hotel import billing
from tallyhouse.hotel.bookings import booking_status
from tallyhouse.hotel.history import UPDATABLE_COLUMNS
from tallyhouse.hotel.pricing import get_rates_from_tables
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.loads import hotel
from tallyhouse.plans.upkeep import bookings as upkeep
from tallyhouse.sources.database import Database
from tallyhouse.sources.tables import SourceDir, SourceTables


def close_hotel_day(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Apply and log booking updates, ingest payments, cancel unpaid bookings and return balances.

    Each step uses the rows accepted by earlier steps, and commits a cancellation atomically with
    its log row. Rerunning on the same feeds is a no-op.
    """
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    initial_log = tables[upkeep.CANCELLATION_LOG_TABLE]
    existing_bookings = tables.behind(database)["bookings"]
    with database.change() as change:
        upkeep.append_to_log(
            change,
            upkeep.ingest_booking_updates(change, tables),
            existing_bookings,
            initial_log,
            as_of,
        )
    folder = database.folder
    hotel.intake_payments(spark, source_dir, folder)
    upkeep.daily_cancellation_sweep(
        spark, [folder, *tables.folders], folder, as_of, retries=0
    )

    updated_db = Database(spark, folder)
    bookings = updated_db.read("bookings")
    payments = updated_db.read("booking_payments")
    logged_by = F.when(F.col("earlier"), "earlier").when(F.col("is_new"), "update")
    log = with_match_flag(
        upkeep.read_log(updated_db), initial_log.select("booking_id"), "earlier"
    )
    log_origins = log.select(
        "booking_id", logged_by.otherwise("sweep").alias("logged_by")
    )
    return (
        with_match_flag(bookings, updated_db.read(upkeep.LAST_SWEPT), "swept")
        .join(log_origins, "booking_id", "left")
        .join(
            billing.compute_balances(
                bookings, payments, get_rates_from_tables(tables.behind(updated_db))
            ),
            "booking_id",
        )
        .select(
            "booking_id",
            *UPDATABLE_COLUMNS,
            "swept",
            "logged_by",
            booking_status(as_of).alias("booking_status"),
            "total_cost",
            "total_paid",
            "balance",
        )
    )
