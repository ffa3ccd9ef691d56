"""Maintenance jobs for stored bookings and the cancellation log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.hotel import cancellations, history
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.loading import bootstrap_table, insert, filter_unloaded_rows
from tallyhouse.operators.referential import filter_deletable_keys, delete_parents
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.parents import resolve_foreign_keys
from tallyhouse.plans.retries import with_retries
from tallyhouse.sources.database import Change, Database
from tallyhouse.sources.tables import SourceDir, SourceTables

CANCELLATION_LOG_TABLE = catalog.CANCELLATIONS.name
# Table of the booking ids cancelled by the latest sweep.
LAST_SWEPT = "last_swept"

# The cancellation log plus `is_new`, which distinguishes rows added by updates from initial rows.
UPDATE_LOG = catalog.CANCELLATIONS.traced_by(is_new="boolean")


def daily_cancellation_sweep(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    retries: int = 2,
    retry_seconds: float = 60,
) -> DataFrame:
    """Cancel the bookings that are due and unpaid, and log each cancellation once.

    The bookings and the log are committed atomically. The sweep is skipped if it has already run
    for the same `as_of`.
    """
    folder = Database(spark, target_dir).folder
    run_sweep = partial(_cancel_unpaid, spark, source_dir, folder, as_of)
    database = with_retries(run_sweep, retries, retry_seconds)
    bookings = database.read("bookings").select(*catalog.BOOKINGS.columns)
    log = database.read(CANCELLATION_LOG_TABLE).select(*catalog.CANCELLATIONS.columns)
    flagged_bookings = with_match_flag(bookings, database.read(LAST_SWEPT), "swept")
    return flagged_bookings.join(log, "booking_id", "left")


def _cancel_unpaid(
    spark: SparkSession, source_dir: SourceDir, folder: str, as_of: datetime
) -> Database:
    tables = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, folder)
    step = f"sweep {as_of.isoformat()}"
    if database.has_run(step):
        return database
    bookings = tables["bookings"]
    log = tables[CANCELLATION_LOG_TABLE]
    due_unpaid = cancellations.find_due_unpaid_bookings(
        bookings, tables["booking_payments"], as_of.date()
    )
    with database.change(step) as change:
        change.replace(LAST_SWEPT, due_unpaid.select("booking_id"))
        cancelled_ids = change.read(LAST_SWEPT)
        change.replace(
            "bookings", cancellations.apply_cancellations(bookings, cancelled_ids)
        )
        new_entries = cancellations.build_new_log_rows(cancelled_ids, log, as_of)
        change.replace(
            CANCELLATION_LOG_TABLE,
            log.unionByName(new_entries, allowMissingColumns=True),
        )
    return database


def log_cancellations(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Log the cancellations in a batch of updates, once per booking."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    with database.change() as change:
        append_to_log(
            change,
            tables["booking_updates"],
            tables["bookings"],
            tables[CANCELLATION_LOG_TABLE],
            as_of,
        )
    return read_log(database)


def append_to_log(
    change: Change,
    updates: DataFrame,
    bookings: DataFrame,
    initial_log: DataFrame,
    as_of: datetime | None,
) -> None:
    """Append the cancellations in `updates` to the log; quarantine those for unknown bookings."""
    database = change.database
    bootstrap_table(change, UPDATE_LOG, initial_log)
    processed_ids = database.read_or(CANCELLATION_LOG_TABLE, initial_log).select(
        "booking_id"
    )
    if UPDATE_LOG.quarantine in database:
        # A quarantined cancellation is retried once its booking exists.
        still_quarantined = database.read(UPDATE_LOG.quarantine).join(
            bookings, "booking_id", "left_anti"
        )
        processed_ids = processed_ids.unionByName(
            still_quarantined.select("booking_id")
        )
    new_entries = cancellations.build_new_log_rows(
        cancellations.get_cancelled_ids(updates), processed_ids, as_of
    )
    flagged_entries = new_entries.withColumn("is_new", F.lit(True))
    insert(change, UPDATE_LOG, flagged_entries, parents={"bookings": bookings})


def read_log(database: Database) -> DataFrame:
    """Read the cancellation log written by `append_to_log`."""
    is_new = F.isnotnull("is_new").alias("is_new")
    return database.read(CANCELLATION_LOG_TABLE).select(
        *catalog.CANCELLATIONS.columns, is_new
    )


def apply_booking_updates(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge a batch of updates into the bookings, applying the latest valid update per booking.

    Accepted updates are stored in the target, so a late-arriving update in another batch cannot
    overwrite a newer one. Returns every booking with the id of its latest accepted update.
    """
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    with database.change() as change:
        ingest_booking_updates(change, tables, strict)
    latest_updates = history.get_latest_updates(
        database.read(catalog.BOOKING_UPDATES.name).select(
            "booking_id", *history.UPDATE_ORDER
        )
    )
    merged = database.read("bookings").join(latest_updates, "booking_id", "left")
    return merged.select(*catalog.BOOKINGS.columns, "update_id")


def ingest_booking_updates(
    change: Change, tables: SourceTables, strict: bool = False
) -> DataFrame:
    """Store new booking updates, merge them into the bookings and return the accepted updates."""
    database = change.database
    current_tables = tables.behind(change.database)
    table = resolve_foreign_keys(current_tables, catalog.BOOKING_UPDATES)
    batch = filter_unloaded_rows(database, table, tables.once(table.name), "update_id")
    valid_updates = insert(change, table, batch, parents=current_tables, strict=strict)
    applied_updates = database.read_or(table.name, valid_updates.limit(0))
    change.replace(
        "bookings",
        history.merge_updates(
            current_tables["bookings"], valid_updates, applied_updates
        ),
    )
    return valid_updates


def purge_bookings_restricted(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    cutoff: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Delete the bookings placed before `cutoff`, unless a payment or log row references them."""
    tables = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    bookings = tables["bookings"]
    is_before_cutoff = F.col("booking_placement_date") < timestamp_literal(cutoff)
    candidate_keys = bookings.filter(is_before_cutoff).select("booking_id")
    keys_to_delete = filter_deletable_keys(
        tables, catalog.HOTEL, "bookings", candidate_keys
    )
    with database.change() as change:
        change.replace_all(
            delete_parents(tables, catalog.HOTEL, "bookings", keys_to_delete)
        )

    report = bookings
    for flag, table in (
        ("has_payment", "booking_payments"),
        ("has_log_row", CANCELLATION_LOG_TABLE),
    ):
        report = with_match_flag(report, tables[table].select("booking_id"), flag)
    is_referenced = F.col("has_payment") | F.col("has_log_row")
    outcome = (
        F.when(is_before_cutoff & is_referenced, "refused")
        .when(is_before_cutoff, "deleted")
        .otherwise("kept")
    )
    return report.select(
        "booking_id", "has_payment", "has_log_row", outcome.alias("outcome")
    )
