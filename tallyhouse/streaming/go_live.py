"""Launch a shop: seed it with generated data, backfill its history, then stream its orders."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.constraints import REJECT_REASON, accepted
from tallyhouse.operators.loading import IN_TARGET, Table, read_load_outcome
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.loads.feeds import replenish, ingest_orders, ingest_purchases
from tallyhouse.plans.loads.new_shop import add_starter_orders
from tallyhouse.shop import stock
from tallyhouse.sources.database import Database
from tallyhouse.sources.tables import SourceDir, SourceTables
from tallyhouse.streaming.runner import process_available, read_stream
from tallyhouse.streaming.shop import order_intake_writer


def take_shop_live(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    backfill_before: date = date(2023, 7, 1),
    strict: bool = False,
    batches: int = 3,
) -> DataFrame:
    """Generate starter orders, replenish their stock, backfill the feeds, then stream orders.

    Each stored row updates stock exactly once. A feed row that conflicts with a generated id is
    rejected, or fails the load if `strict`. Returns movements, key conflicts and stock per product.
    """
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    starter_orders = add_starter_orders(database, tables, as_of, strict=strict)
    replenish(database, starter_orders, database.read("products", internal=True), as_of)
    with database.change() as txn:
        ingest_purchases(txn, tables, tables["purchases"], strict)
    with database.change() as txn:
        backfill_orders = tables["shop_orders"].filter(
            F.col("order_date") < timestamp_literal(backfill_before)
        )
        ingest_orders(txn, tables, backfill_orders, strict)
    orders = read_stream(tables, "shop_orders", database, batches)
    process_available(order_intake_writer(orders, tables, database, strict))

    products = database.read("products", internal=True)
    opening_stock = stock.reset_to_opening_stock(products).select(
        "product_id", F.col("quantity").alias("opening")
    )
    order_totals = _summarize_movements(
        database, catalog.ORDERS, "product_quantity"
    ).alias("ordered")
    purchase_totals = _summarize_movements(
        database, catalog.PURCHASES, "quantity_purchased"
    ).alias("purchased")
    return (
        products.join(opening_stock, "product_id")
        .join(order_totals, "product_id", "left")
        .join(purchase_totals, "product_id", "left")
        .select(
            "product_id",
            F.col("opening").alias("opening_stock"),
            F.zeroifnull("ordered.stored").alias("order_count"),
            F.zeroifnull("ordered.units").alias("units_ordered"),
            F.zeroifnull("purchased.stored").alias("purchase_count"),
            F.zeroifnull("purchased.units").alias("units_purchased"),
            F.zeroifnull("ordered.clashes").alias("order_clashes"),
            F.zeroifnull("purchased.clashes").alias("purchase_clashes"),
            F.col("quantity").alias("stock"),
        )
    )


def _summarize_movements(
    database: Database, table: Table, quantity_column: str
) -> DataFrame:
    return (
        read_load_outcome(database, table)
        .groupBy("product_id")
        .agg(
            F.count_if(accepted()).alias("stored"),
            F.sum(F.when(accepted(), F.col(quantity_column))).alias("units"),
            F.count_if(F.col(REJECT_REASON) == IN_TARGET).alias("clashes"),
        )
    )
