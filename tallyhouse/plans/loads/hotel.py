"""Incremental loads for the hotel's tables.

Each load skips the source rows that an earlier run has accepted or rejected, so it can be rerun
with or without new source rows. Parent tables are read from the target if present, otherwise from
the source. With `strict`, any invalid row fails the load and nothing is written.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.operators.constraints import (
    REJECT_REASON,
    Before,
    ForeignKey,
    OneOf,
    Positive,
    Required,
    accepted,
)
from tallyhouse.operators.loading import (
    insert,
    read_load_outcome,
    filter_unloaded_rows,
    validate_new_rows,
    write_validated,
)
from tallyhouse.plans.outcomes import union_tables
from tallyhouse.plans.parents import resolve_foreign_keys, mark_parent_loaded
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import ID, get_key_column
from tallyhouse.sources.tables import SourceDir, SourceTables

RENUMBERED_BOOKINGS = catalog.BOOKINGS.traced_by(source_id=ID)


def register_clients(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load raw contacts as clients with surrogate keys, which later rows must reference."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    contacts = tables["contacts"].drop("middle_name")
    with database.change() as change:
        mark_parent_loaded(change, "contacts")
        batch = filter_unloaded_rows(database, catalog.CLIENTS, contacts, "contact_id")
        insert(change, catalog.CLIENTS, batch, number_by=["contact_id"], strict=strict)
    return read_load_outcome(database, catalog.CLIENTS)


def intake_bookings(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest a batch of bookings with surrogate keys, keeping the original id in `source_id`."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    current_tables = tables.behind(database)
    table = resolve_foreign_keys(current_tables, RENUMBERED_BOOKINGS)
    bookings = tables["bookings"].withColumnRenamed("booking_id", "source_id")
    with database.change() as change:
        batch = filter_unloaded_rows(database, table, bookings, "source_id")
        insert(
            change,
            table,
            batch,
            parents=current_tables,
            number_by=["source_id"],
            strict=strict,
        )
    return read_load_outcome(database, table)


def intake_payments(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the payment feed, inserting each valid payment once."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    current_tables = tables.behind(database)
    table = resolve_foreign_keys(current_tables, catalog.PAYMENTS)
    with database.change() as change:
        validated = validate_new_rows(
            database, table, tables[table.name], current_tables
        )
        write_validated(change, table, validated, strict)
    return read_load_outcome(database, table, generated=False)


def load_hotel_database(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Copy all six hotel tables with their ids, excluding invalid rows and their dependent rows.

    Parents are loaded and committed first, and children are validated against the accepted parents.
    Lengths and ranges are not checked, because the target columns are as wide as the source's.
    """
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    loaded_tables: dict[str, DataFrame] = {}
    outcomes = {}
    for catalog_table in catalog.HOTEL:
        row_checks = catalog_table.rules_of(Required, OneOf, Positive, Before)
        foreign_keys = catalog_table.rules_of(ForeignKey)
        table = replace(catalog_table, rules=row_checks + foreign_keys)
        key = get_key_column(table.name)
        with database.change() as change:
            batch = filter_unloaded_rows(database, table, tables.once(table.name), key)
            insert(change, table, batch, parents=loaded_tables)
        loaded_tables[table.name] = database.read(table.name)
        outcome = (
            F.when(accepted(), "accepted")
            .when(
                F.col(REJECT_REASON).isin([fk.reason for fk in foreign_keys]), "orphan"
            )
            .otherwise("invalid")
        )
        outcomes[table.name] = read_load_outcome(database, table).select(
            F.col(key).alias("row_id"), outcome.alias("outcome")
        )
    return union_tables(outcomes)
