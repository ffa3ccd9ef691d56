"""Maintenance jobs for the hotel's rooms and room prices."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.hotel import pricing
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.referential import filter_deletable_keys, delete_parents
from tallyhouse.plans.outcomes import union_tables
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import get_key_column
from tallyhouse.sources.tables import SourceDir, SourceTables


def reprice_rooms(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    room_types: tuple[str, ...] = ("Mega", "Enterprise"),
    factor: Decimal = Decimal("1.1"),
) -> DataFrame:
    """Multiply the daily price of `room_types` by `factor` and return bookings whose cost changes.

    The factor is applied to the source prices, so repeated in-place runs compound it.
    """
    tables = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    structures = tables["room_structures"]
    with database.change() as change:
        change.replace(
            "room_structures", pricing.reprice(structures, room_types, factor)
        )
    return pricing.find_cost_changes(
        tables["bookings"],
        tables["rooms"],
        structures,
        database.read("room_structures"),
    )


def delete_rooms_restricted(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Delete the rooms that were never booked, then the room structures that no room references."""
    source = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    tables = {name: source[name] for name in ("bookings", "rooms", "room_structures")}
    outcomes = {}
    with database.change() as change:
        for name in ("rooms", "room_structures"):
            candidate_keys = source[name].select(get_key_column(name))
            keys_to_delete = filter_deletable_keys(
                tables, catalog.HOTEL, name, candidate_keys
            )
            change.replace_all(
                delete_parents(tables, catalog.HOTEL, name, keys_to_delete)
            )
            tables[name] = change.read(name)
            flagged = with_match_flag(
                candidate_keys, tables[name].select(get_key_column(name)), "held"
            )
            outcomes[name] = flagged.toDF("row_id", "held")
    outcome = F.when(F.col("held"), "refused").otherwise("deleted")
    return union_tables(outcomes).select(
        "table_name", "row_id", outcome.alias("outcome")
    )
