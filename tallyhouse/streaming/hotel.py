"""Streaming jobs for bookings, cancellations and missing payments.

Each `*_writer` takes streams from any source and returns a writer to start with any trigger. Each
`stream_*` function runs a writer over all available source data and returns its output table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import is_on_or_before
from tallyhouse.hotel.bookings import is_cancelled
from tallyhouse.hotel.history import UPDATE_ORDER
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.upkeep.bookings import (
    CANCELLATION_LOG_TABLE,
    append_to_log,
    read_log,
)
from tallyhouse.sources.database import Change, Database
from tallyhouse.sources.merging import MergeRule
from tallyhouse.sources.schemas import ID, TIME
from tallyhouse.sources.tables import SourceDir, SourceTables
from tallyhouse.streaming.runner import process_available, publish_batches, read_stream

BOOKINGS = "bookings"
UNPAID = "unpaid_bookings"


def cancellation_log_writer(
    updates: DataFrame,
    bookings: DataFrame,
    initial_log: DataFrame,
    database: Database,
    as_of: datetime | None = None,
) -> DataStreamWriter:
    """Log each cancelled booking once, timestamped with `as_of` or the batch's processing time."""

    def write_batch(txn: Change, batch: DataFrame) -> None:
        append_to_log(txn, batch, bookings, initial_log, as_of)

    cancellations = updates.filter(is_cancelled()).select("booking_id", "entry_date")
    return publish_batches(cancellations, database, CANCELLATION_LOG_TABLE, write_batch)


def booking_upsert_writer(
    updates: DataFrame, bookings: DataFrame, database: Database
) -> DataStreamWriter:
    """Upsert `updates` into a copy of `bookings`. Each batch writes only the affected bookings.

    Rows are ranked by event time rather than batch order, so a late-arriving older update never
    overwrites a newer one.
    """
    rule = MergeRule(
        ["booking_id"], order=UPDATE_ORDER, fixed=["booking_placement_date"]
    )
    initial_snapshot = bookings.withColumns(
        {"update_id": F.lit(None).cast(ID), "updated_at": F.lit(None).cast(TIME)}
    )
    if BOOKINGS not in database:
        with database.change() as txn:
            txn.merge(BOOKINGS, initial_snapshot, rule)

    def write_batch(txn: Change, batch: DataFrame) -> None:
        txn.merge(BOOKINGS, latest_per_key(batch, rule.key, rule.order), rule)

    return publish_batches(updates, database, BOOKINGS, write_batch)


def unpaid_list_writer(
    bookings: DataFrame, payments: DataFrame, database: Database
) -> DataStreamWriter:
    """Track active bookings with no payment. Bookings and payments may arrive in either order.

    Both streams are aggregated into one small state row per booking. A stream-stream join would
    have to keep every row from both sides in state indefinitely.
    """
    active_bookings = bookings.filter(~is_cancelled()).select(
        "booking_id", "client_id", "entry_date"
    )
    paid_flags = payments.filter(F.isnotnull("booking_id")).select(
        "booking_id", F.lit(True).alias("paid")
    )
    booking_states = (
        active_bookings.unionByName(paid_flags, allowMissingColumns=True)
        .groupBy("booking_id")
        .agg(*[F.max(name).alias(name) for name in ("client_id", "entry_date", "paid")])
        .filter(F.isnotnull("entry_date"))
    )

    def write_batch(txn: Change, batch: DataFrame) -> None:
        txn.merge(UNPAID, batch, MergeRule(["booking_id"], removed_by="paid"))

    return publish_batches(booking_states, database, UNPAID, write_batch)


def stream_cancellation_log(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    batches: int = 3,
) -> DataFrame:
    """Log each cancelled booking exactly once as booking updates arrive."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    updates = read_stream(tables, "booking_updates", database, batches)
    process_available(
        cancellation_log_writer(
            updates, tables["bookings"], tables[CANCELLATION_LOG_TABLE], database, as_of
        )
    )
    return read_log(database)


def stream_booking_upserts(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert booking updates into the bookings table, handling late and out-of-order events."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    updates = read_stream(tables, "booking_updates", database, batches)
    process_available(booking_upsert_writer(updates, tables["bookings"], database))
    return database.read(BOOKINGS)


def stream_unpaid_bookings(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    batches: int = 3,
) -> DataFrame:
    """Maintain the table of unpaid bookings and flag those that are due at `as_of`."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    bookings = read_stream(tables, "bookings", database, batches)
    payments = read_stream(tables, "booking_payments", database, batches)
    process_available(unpaid_list_writer(bookings, payments, database))
    return database.read(UNPAID).withColumn(
        "is_due", is_on_or_before("entry_date", as_of.date())
    )
