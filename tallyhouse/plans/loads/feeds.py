"""Ingest the shop's daily feeds into its tables.

Rows and their stock updates are committed together. Products and customers are read from the
target once it has them, and from the source until then. With `strict`, any invalid row fails the
load and nothing is written.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.operators.constraints import (
    REJECT_REASON,
    ForeignKey,
    Required,
    validate,
)
from tallyhouse.operators.feeds import content_checksum
from tallyhouse.operators.loading import (
    bootstrap_table,
    insert,
    read_load_outcome,
    filter_unloaded_rows,
    reject_existing_ids,
    validate_new_rows,
    write_validated,
)
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.outcomes import with_stock
from tallyhouse.plans.parents import resolve_foreign_keys
from tallyhouse.shop import seeding, stock
from tallyhouse.sources.database import Change, Database
from tallyhouse.sources.schemas import ID, TEXT, get_key_column
from tallyhouse.sources.tables import SourceDir, SourceTables

# Orders of any size are replenished, so the range check for regular purchases does not apply.
REPLENISHMENTS = replace(
    catalog.PURCHASES.traced_by(order_id=ID),
    rules=catalog.PURCHASES.rules_of(Required, ForeignKey),
)

# Revalidated orders keep their original reject reason in this column.
_FIRST_REASON = "_first_reason"


def ingest_orders(
    change: Change, tables: SourceTables, orders: DataFrame, strict: bool = False
) -> None:
    """Insert new, valid `orders` and deduct them from stock, for batch and streaming loads."""
    current_tables = tables.behind(change.database)
    table = resolve_foreign_keys(current_tables, catalog.ORDERS)
    validated = validate_new_rows(change.database, table, orders, current_tables)
    inserted = write_validated(change, table, validated, strict)
    change.replace("products", stock.deduct_stock(current_tables["products"], inserted))


def ingest_purchases(
    change: Change, tables: SourceTables, purchases: DataFrame, strict: bool = False
) -> None:
    """Insert new, valid `purchases` and add them to stock."""
    current_tables = tables.behind(change.database)
    table = catalog.PURCHASES
    validated = validate_new_rows(change.database, table, purchases, current_tables)
    inserted = write_validated(change, table, validated, strict)
    change.replace("products", stock.restock(current_tables["products"], inserted))


def intake_orders(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the order feed: insert each valid order once and deduct it from stock."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    with database.change() as change:
        ingest_orders(change, tables, tables["shop_orders"], strict)
    feed_orders = read_load_outcome(database, catalog.ORDERS, generated=False)
    outcome = with_stock(feed_orders, database, "stock_left")
    return outcome.select(
        "order_id", "product_id", "product_quantity", REJECT_REASON, "stock_left"
    )


def readmit_quarantined_orders(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Ingest orders, add late-arriving customers and products, and revalidate quarantined orders.

    Late-arriving rows with an existing id are ignored. Returns all orders ever quarantined.
    """
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    with database.change() as change:
        ingest_orders(change, tables, tables["shop_orders"])

    existing_tables = tables.behind(database)
    with database.change() as change:
        for name in ("customer_profiles", "products"):
            new_rows = tables[f"late_{name}"].join(
                existing_tables[name], get_key_column(name), "left_anti"
            )
            if name not in database:
                change.append(name, existing_tables[name])
            change.append(name, new_rows)

    current_tables = tables.behind(database)
    table = resolve_foreign_keys(current_tables, catalog.ORDERS).traced_by(
        **{_FIRST_REASON: TEXT}
    )
    quarantined = database.read(table.quarantine, internal=True)
    # Retry only feed orders: generated orders were never assigned an id, and migrated orders
    # reference customer ids from another system.
    is_migrated = (
        F.isnotnull("source_id") if "source_id" in quarantined.columns else F.lit(False)
    )
    is_from_feed = F.isnotnull("order_id") & ~is_migrated
    reason_cols = [
        name for name in (_FIRST_REASON, REJECT_REASON) if name in quarantined.columns
    ]
    to_retry = quarantined.filter(is_from_feed).withColumn(
        _FIRST_REASON, F.coalesce(*reason_cols)
    )
    validated = validate(to_retry.drop(REJECT_REASON), table.rules, current_tables)
    with database.change() as change:
        change.replace(table.quarantine, quarantined.filter(~is_from_feed))
        inserted = write_validated(
            change, table, reject_existing_ids(database, table, validated)
        )
        change.replace(
            "products", stock.deduct_stock(current_tables["products"], inserted)
        )

    revalidated = read_load_outcome(database, table).filter(F.isnotnull(_FIRST_REASON))
    return with_stock(revalidated, database, "stock_left").select(
        "order_id",
        "customer_id",
        "product_id",
        "product_quantity",
        F.col(_FIRST_REASON).alias("first_reason"),
        REJECT_REASON,
        "stock_left",
    )


def intake_purchases(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the purchase feed: insert each valid purchase once and add it to stock."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    with database.change() as change:
        ingest_purchases(change, tables, tables["purchases"], strict)
    purchase_totals = (
        database.read(catalog.PURCHASES.name)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("purchases"), F.sum("quantity_purchased").alias("units")
        )
    )
    return (
        database.read("products")
        .join(purchase_totals, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "unit_price",
            F.zeroifnull("purchases").alias("purchase_count"),
            F.zeroifnull("units").alias("units_added"),
            "quantity",
        )
    )


def intake_addresses(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    strict: bool = False,
    batch_name: str | None = None,
) -> DataFrame:
    """Load staged addresses into the address table, whose columns are narrower.

    Addresses have no key and may contain legitimate duplicates, so reruns cannot be detected per
    row. Instead, the load is idempotent per batch. A batch is identified by its content checksum,
    regardless of source location; to load the same rows again, pass a `batch_name`.
    """
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    staged = tables["customer_addresses"]
    current_tables = tables.behind(database)
    step = address_step_name(staged, batch_name)
    if not database.has_run(step):
        with database.change(step) as change:
            table = resolve_foreign_keys(current_tables, catalog.ADDRESSES)
            insert(change, table, staged, parents=current_tables, strict=strict)
    return read_load_outcome(database, catalog.ADDRESSES)


def address_step_name(staged: DataFrame, batch_name: str | None = None) -> str:
    """Return the step name used as the idempotency key for a batch of addresses."""
    return f"intake addresses {batch_name or content_checksum(staged)}"


def replenish_from_orders(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Replenish the ordered stock with one new purchase per order."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    products = tables.behind(database)["products"]
    replenish(
        database, tables["shop_orders"], products, as_of, tables.once("purchases")
    )
    replenishments = read_load_outcome(database, REPLENISHMENTS).filter(
        F.isnotnull("order_id")
    )
    return with_stock(replenishments, database, "stock_after").select(
        "order_id",
        "transaction_id",
        "product_id",
        "quantity_purchased",
        "stock_after",
        REJECT_REASON,
    )


def replenish(
    database: Database,
    orders: DataFrame,
    products: DataFrame,
    as_of: datetime,
    historical_purchases: DataFrame | None = None,
) -> None:
    """Append a purchase for each order that has none yet, and commit the restocked `products`.

    If the purchase table does not exist, it is bootstrapped from `historical_purchases`.
    """
    table = REPLENISHMENTS
    with database.change() as change:
        if historical_purchases is not None:
            bootstrap_table(change, table, historical_purchases)
        inserted = insert(
            change,
            table,
            filter_unloaded_rows(
                database,
                table,
                seeding.generate_replenishment_purchases(orders),
                "order_id",
            ),
            parents={"products": products},
            number_by=["order_id"],
            as_of=as_of,
        )
        change.replace("products", stock.restock(products, inserted))
