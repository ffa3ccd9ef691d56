"""Migrate historical data into a hotel or shop database that generates its own surrogate keys.

Foreign keys are validated against the source ids of successfully loaded parents, then remapped to
the parents' new ids. Rejected rows are quarantined with their source ids. Each table is committed
separately and already processed rows are skipped, so an interrupted run can resume.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.operators.constraints import (
    REJECT_REASON,
    ForeignKey,
    MaxLength,
    OneOf,
    accepted,
)
from tallyhouse.operators.loading import (
    Table,
    bootstrap_table,
    insert,
    read_load_outcome,
    filter_unloaded_rows,
    validate_new_rows,
    write_validated,
    remap_accepted_keys,
)
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.loads import hotel
from tallyhouse.plans.loads.feeds import address_step_name
from tallyhouse.plans.loads.new_shop import ADDRESSES, add_customers
from tallyhouse.plans.outcomes import union_tables
from tallyhouse.shop import seeding, stock
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import ID, get_key_column
from tallyhouse.sources.tables import SourceDir, SourceTables

ORDERS = catalog.ORDERS.traced_by(source_id=ID)
PAYMENTS = catalog.PAYMENTS.traced_by(source_id=ID)
CANCELLATION_LOG = replace(
    catalog.CANCELLATIONS.traced_by(source_id=ID),
    rules=[
        *catalog.CANCELLATIONS.rules_of(ForeignKey),
        *[
            rule
            for rule in catalog.CANCELLATIONS.rules_of(MaxLength)
            if rule.column == "reason"
        ],
        OneOf("initiator", catalog.INITIATORS, "initiator"),
    ],
)
# Quarantine table for profiles that cannot be loaded as customers because no contact matches.
UNLINKED_PROFILES = "customer_profiles_quarantine"


def migrate_hotel_history(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Migrate hotel clients, bookings, payments and the cancellation log, assigning new ids."""
    database_dir = Database(spark, target_dir).folder
    client_outcomes = hotel.register_clients(spark, source_dir, database_dir)
    tables = SourceTables(spark, source_dir)
    database = Database(spark, database_dir)
    outcomes = {
        "contacts": client_outcomes.withColumnRenamed("contact_id", "source_id")
    }
    id_mappings = {
        "contacts": database.read(catalog.CLIENTS.name).select(
            "contact_id", "client_id"
        )
    }
    for table in (hotel.RENUMBERED_BOOKINGS, PAYMENTS, CANCELLATION_LOG):
        _migrate_table(database, tables, table, id_mappings)
        outcomes[table.name] = read_load_outcome(database, table).filter(
            F.isnotnull("source_id")
        )
        id_mappings[table.name] = database.read(table.name).select(
            "source_id", get_key_column(table.name)
        )
    id_cols = ("client_id", "booking_id", "confirmation_id")
    accepted_id_exprs = [
        F.when(accepted(), F.col(name)).alias(name) for name in id_cols
    ]
    return union_tables(outcomes).select(
        "table_name", "source_id", *accepted_id_exprs, REJECT_REASON
    )


def migrate_shop_history(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Migrate shop customers with their addresses and orders, assigning new customer ids.

    Returns the load outcomes aggregated by table and source customer.
    """
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    contacts = tables["contacts"]
    profiles = tables["customer_profiles"]
    add_customers(database, seeding.stage_people(contacts, profiles), "loaded", as_of)
    customers = read_load_outcome(database, catalog.CUSTOMERS).filter(
        F.col("origin") == "loaded"
    )
    id_mapping = customers.filter(accepted()).select("source_id", "customer_id")
    fk_mappings = {"customer_id": id_mapping}
    parents = {
        "customer_profiles": id_mapping.select(F.col("source_id").alias("customer_id")),
        "products": tables.behind(database)["products"],
    }

    def with_source_id(df: DataFrame) -> DataFrame:
        return df.withColumn("source_id", F.col("customer_id"))

    unmatched_profiles = with_source_id(
        profiles.join(contacts, "contact_id", "left_anti")
    )
    addresses = tables[ADDRESSES.name]
    step = address_step_name(addresses)
    with database.change(step) as change:
        reason = F.lit("unknown_contact")
        change.replace(
            UNLINKED_PROFILES, unmatched_profiles.withColumn(REJECT_REASON, reason)
        )
        if not database.has_run(step):
            insert(
                change,
                ADDRESSES,
                with_source_id(addresses),
                parents=parents,
                new_keys=fk_mappings,
            )
        validated = with_source_id(
            validate_new_rows(database, ORDERS, tables[ORDERS.name], parents)
        )
        inserted = write_validated(
            change, ORDERS, remap_accepted_keys(validated, fk_mappings)
        )
        change.replace("products", stock.deduct_stock(parents["products"], inserted))

    outcomes = {
        "customer_profiles": customers.unionByName(
            database.read(UNLINKED_PROFILES), True
        ),
        ADDRESSES.name: read_load_outcome(database, ADDRESSES),
        ORDERS.name: read_load_outcome(database, ORDERS, generated=False),
    }
    outcome = F.coalesce(REJECT_REASON, F.lit("accepted")).alias("outcome")
    return (
        union_tables(outcomes)
        .groupBy("table_name", "source_id", outcome)
        .agg(
            F.max(F.when(accepted(), F.col("customer_id"))).alias("customer_id"),
            F.count("*").alias("row_count"),
            F.sum(F.when(accepted(), F.col("product_quantity"))).alias("units"),
        )
    )


def _migrate_table(
    database: Database,
    tables: SourceTables,
    table: Table,
    id_mappings: dict[str, DataFrame],
) -> None:
    """Load one hotel table. `id_mappings` holds the (source, new) ids of each migrated parent."""
    rooms = tables.behind(database)["rooms"]
    parents, fk_mappings = {"rooms": rooms}, {}
    for fk in table.rules_of(ForeignKey):
        if fk.parent in id_mappings:
            fk_mappings[fk.column] = id_mappings[fk.parent].dropna()
            parents[fk.parent] = fk_mappings[fk.column].toDF(fk.parent_key, "new_id")
    source_df = tables.once(table.name).withColumn(
        "source_id", F.col(get_key_column(table.name))
    )
    with database.change() as change:
        bootstrap_table(change, catalog.ROOMS, rooms)
        insert(
            change,
            table,
            filter_unloaded_rows(database, table, source_df, "source_id"),
            parents=parents,
            number_by=["source_id"] if table.identity else (),
            new_keys=fk_mappings,
        )
