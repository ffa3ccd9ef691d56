"""Initial load of a new shop database, table by table or in a single run.

Each step is committed separately and is idempotent, so an interrupted run resumes without
duplicating rows, ids or stock changes. Sources are loaded in full unless limits are given to
build a small demo dataset.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.operators.constraints import REJECT_REASON, accepted
from tallyhouse.operators.loading import (
    get_max_id,
    insert,
    read_load_outcome,
    filter_unloaded_rows,
)
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.loads.feeds import replenish
from tallyhouse.plans.outcomes import union_tables, with_stock
from tallyhouse.plans.parents import mark_parent_loaded, read_parent_table
from tallyhouse.shop import orders, seeding, stock
from tallyhouse.shop.seeding import IdRange
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import ID
from tallyhouse.sources.tables import SourceDir, SourceTables

ADDRESSES = catalog.ADDRESSES.traced_by(source_id=ID)
PRODUCTS = catalog.PRODUCTS.traced_by(pair_number=ID, line_count="bigint")
SNAPSHOT = "order_snapshot"

# Tables in the full-load summary: label -> (table name, id column, quantity column).
_SUMMARY_SPECS = {
    "customers": (catalog.CUSTOMERS.name, "customer_id", None),
    "addresses": (ADDRESSES.name, "customer_id", None),
    "products": (PRODUCTS.name, "product_id", "quantity"),
    "orders": (catalog.ORDERS.name, "order_id", "product_quantity"),
    "order_snapshot": (SNAPSHOT, "order_id", "product_quantity"),
    "purchases": (catalog.PURCHASES.name, "transaction_id", "quantity_purchased"),
}


def load_customers(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    strict: bool = False,
) -> DataFrame:
    """Load each profile that has a contact as a customer, with `as_of` as the sign-up date."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    people = seeding.stage_people(tables["contacts"], tables["customer_profiles"])
    add_customers(database, people, "loaded", as_of, strict=strict)
    return _read_customer_outcome(database, "loaded")


def derive_customers(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    max_derived: int | None = None,
) -> DataFrame:
    """Derive a synthetic customer from each source person and insert it with an unused id."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    profiles = tables["customer_profiles"]
    derived = seeding.generate_synthetic_customers(
        seeding.stage_people(tables["contacts"], profiles), max_derived
    )
    max_source_id = get_max_id(profiles, "customer_id")
    add_customers(database, derived, "derived", as_of, after_id=max_source_id)
    return _read_customer_outcome(database, "derived")


def load_addresses(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    max_addresses: int | None = None,
) -> DataFrame:
    """Load addresses from the external database, assigning the n-th address to customer n."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    customers = read_parent_table(tables.behind(database), "customer_profiles")
    _add_addresses(database, tables, customers, max_addresses)
    return read_load_outcome(database, ADDRESSES)


def load_products(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    max_products: int | None = None,
) -> DataFrame:
    """Load the product catalogue from the external database's product names and sales prices."""
    database = Database(spark, target_dir)
    _add_products(database, SourceTables(spark, source_dir), max_products)
    return read_load_outcome(database, PRODUCTS).select(
        "pair_number",
        "product_id",
        "product_name",
        "unit_price",
        "line_count",
        "quantity",
        REJECT_REASON,
    )


def generate_orders(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    buyers: IdRange | None = None,
) -> DataFrame:
    """Generate a starter order for each customer and deduct the valid orders from stock.

    Each run uses a new staging table, so it never reads data left by an interrupted run.
    """
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    add_starter_orders(database, tables, as_of, buyers)
    load_outcome = read_load_outcome(database, catalog.ORDERS, generated=True)
    return with_stock(load_outcome, database, "stock_left").select(
        "customer_id",
        "order_id",
        "product_id",
        "product_quantity",
        "payment_means",
        "order_date",
        "delivery_date",
        "stock_left",
        REJECT_REASON,
    )


def snapshot_orders(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    name: str = SNAPSHOT,
) -> DataFrame:
    """Snapshot all orders with their cost and status at `as_of`, unless the snapshot exists."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    _snapshot_orders(database, name, tables["shop_orders"], tables["products"], as_of)
    return database.read(name)


def load_shop_database(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    max_derived: int | None = None,
    max_addresses: int | None = None,
    max_products: int | None = None,
    buyers: IdRange | None = None,
) -> DataFrame:
    """Run all initial loads, each using the rows accepted so far, and return per-table totals."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    people = seeding.stage_people(tables["contacts"], tables["customer_profiles"])
    add_customers(database, people, "loaded", as_of)
    add_customers(
        database,
        seeding.generate_synthetic_customers(people, max_derived),
        "derived",
        as_of,
    )
    customers = database.read(catalog.CUSTOMERS.name)
    _add_addresses(database, tables, customers, max_addresses)
    _add_products(database, tables, max_products)
    starter_orders = add_starter_orders(database, tables, as_of, buyers)
    products = database.read("products", internal=True)
    _snapshot_orders(database, SNAPSHOT, starter_orders, products, as_of)
    replenish(database, starter_orders, products, as_of)
    return union_tables(
        {label: _summarize(database, *spec) for label, spec in _SUMMARY_SPECS.items()}
    )


def add_customers(
    database: Database,
    people: DataFrame,
    origin: str,
    as_of: datetime,
    after_id: int | None = None,
    strict: bool = False,
) -> None:
    """Insert the `people` not yet loaded from `origin` as customers with generated ids.

    Loaded customers replace the profiles as the foreign key parent table; derived customers are
    only appended.
    """
    staged = people.withColumn("origin", F.lit(origin))
    with database.change() as change:
        if origin == "loaded":
            mark_parent_loaded(change, "customer_profiles")
        insert(
            change,
            catalog.CUSTOMERS,
            filter_unloaded_rows(
                database, catalog.CUSTOMERS, staged, "origin", "source_id"
            ),
            number_by=["source_id"],
            after_id=after_id,
            as_of=as_of,
            strict=strict,
        )


def add_starter_orders(
    database: Database,
    tables: SourceTables,
    as_of: datetime,
    buyers: IdRange | None = None,
    strict: bool = False,
) -> DataFrame:
    """Insert one order per customer and deduct it from stock, unless this step has already run.

    Returns the accepted orders that have generated ids.
    """
    if not database.has_run("seed orders"):
        current_tables = tables.behind(database)
        customers = read_parent_table(current_tables, "customer_profiles")
        products = current_tables["products"]
        with database.change("seed orders") as change:
            inserted = insert(
                change,
                catalog.ORDERS,
                seeding.generate_starter_orders(customers, as_of, buyers),
                parents={"customer_profiles": customers, "products": products},
                number_by=["customer_id"],
                as_of=as_of,
                strict=strict,
            )
            change.replace("products", stock.deduct_stock(products, inserted))
    load_outcome = read_load_outcome(database, catalog.ORDERS, generated=True)
    return load_outcome.filter(accepted()).drop(REJECT_REASON)


def _read_customer_outcome(database: Database, origin: str) -> DataFrame:
    return (
        read_load_outcome(database, catalog.CUSTOMERS)
        .filter(F.col("origin") == origin)
        .drop("origin")
    )


def _add_addresses(
    database: Database, tables: SourceTables, customers: DataFrame, limit: int | None
) -> None:
    if database.has_run("seed addresses"):
        return
    staged = seeding.addresses(
        tables["customer"], tables["nation"], tables["region"], limit
    )
    with database.change("seed addresses") as change:
        insert(change, ADDRESSES, staged, parents={"customer_profiles": customers})


def _add_products(database: Database, tables: SourceTables, limit: int | None) -> None:
    if database.has_run("seed products"):
        return
    staged = seeding.build_product_catalogue(tables["part"], tables["lineitem"], limit)
    with database.change("seed products") as change:
        insert(change, PRODUCTS, staged, number_by=["pair_number"])


def _snapshot_orders(
    database: Database,
    name: str,
    all_orders: DataFrame,
    products: DataFrame,
    as_of: datetime,
) -> None:
    if name not in database:
        with database.change() as change:
            change.replace(name, orders.build_order_ledger(all_orders, products, as_of))


def _summarize(
    database: Database, table_name: str, id_column: str, quantity_column: str | None
) -> DataFrame:
    return database.read(table_name).agg(
        F.count("*").alias("row_count"),
        F.min(id_column).alias("min_id"),
        F.max(id_column).alias("max_id"),
        (
            F.sum(quantity_column) if quantity_column else F.lit(None).cast("bigint")
        ).alias("units"),
    )
