"""Streaming jobs for stock levels, order ingestion and revenue.

Each `*_writer` takes streams from any source and returns a writer to start with any trigger. Each
`stream_*` function runs a writer over all available source data and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import catalog
from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.functions.money import sum_money
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.constraints import REJECT_REASON, accepted
from tallyhouse.operators.loading import read_load_outcome
from tallyhouse.plans.loads.feeds import ingest_orders
from tallyhouse.plans.shop.inventory import read_opening_products
from tallyhouse.session import build_hash_join_session
from tallyhouse.shop import stock
from tallyhouse.shop.orders import with_order_cost, with_price
from tallyhouse.sources.database import Change, Database
from tallyhouse.sources.merging import MergeRule
from tallyhouse.sources.tables import SourceDir, SourceTables
from tallyhouse.streaming.runner import (
    process_available,
    deduplicate_stream,
    rebind_to_session,
    publish_batches,
    read_stream,
)

STOCK = "live_stock"
REVENUE = "daily_revenue"


def stock_writer(
    products: DataFrame, purchases: DataFrame, orders: DataFrame, database: Database
) -> DataStreamWriter:
    """Maintain stock levels per product. Each batch writes only the affected products."""
    rule = MergeRule(
        ["product_id"], summed=["units_purchased", "units_ordered", "stock"]
    )
    if STOCK not in database:
        opening_stock = products.selectExpr(
            "product_id",
            "0L AS units_purchased",
            "0L AS units_ordered",
            "quantity AS stock",
        )
        with database.change() as txn:
            txn.merge(STOCK, opening_stock, rule)

    def write_batch(txn: Change, batch: DataFrame) -> None:
        deltas = batch.groupBy("product_id").agg(
            stock.units_purchased().alias("units_purchased"),
            stock.units_ordered().alias("units_ordered"),
            (stock.units_purchased() - stock.units_ordered()).alias("stock"),
        )
        txn.merge(STOCK, deltas.join(products.select("product_id"), "product_id"), rule)

    movements = stock.union_movements(purchases, orders).select(
        "is_order", "units", "product_id", "movement_id"
    )
    unique_movements = deduplicate_stream(movements, "is_order", "movement_id")
    return publish_batches(unique_movements, database, STOCK, write_batch)


def order_intake_writer(
    orders: DataFrame, tables: SourceTables, database: Database, strict: bool = False
) -> DataStreamWriter:
    """Ingest each order exactly once, either storing it and deducting stock or quarantining it.

    The stream is stateless. Like a batch load, it deduplicates against the target tables.
    """

    def write_batch(txn: Change, batch: DataFrame) -> None:
        ingest_orders(txn, tables, rebind_to_session(batch, database.spark), strict)

    return publish_batches(orders, database, "order_intake", write_batch)


def revenue_writer(
    orders: DataFrame, products: DataFrame, database: Database
) -> DataStreamWriter:
    """Maintain order totals per day and payment method. Each batch writes only affected totals."""
    rule = MergeRule(
        ["order_day", "payment_means"], summed=["order_count", "units", "revenue"]
    )
    valid_orders = orders.filter(
        F.isnotnull("order_date") & (F.col("product_quantity") > 0)
    ).select(
        truncate_to_day("order_date").alias("order_day"),
        F.coalesce(normalize_label("payment_means"), F.lit("unknown")).alias(
            "payment_means"
        ),
        "product_quantity",
        "product_id",
        "order_id",
    )
    prices = products.withColumn("unit_price", F.zeroifnull("unit_price"))
    session = build_hash_join_session(database.spark)

    def write_batch(txn: Change, batch: DataFrame) -> None:
        # Few orders share a day, payment method and product, so pre-aggregating wastes a shuffle.
        # An inner join to an empty product table could skip the batch, which must run to update state.
        priced_orders = with_price(
            rebind_to_session(batch, session).filter(F.isnotnull("product_id")), prices
        )
        units = F.when(F.isnotnull("unit_price"), F.col("product_quantity"))
        deltas = priced_orders.groupBy(*rule.key).agg(
            F.count(units).alias("order_count"),
            F.sum(units).alias("units"),
            sum_money(F.col("unit_price") * units).alias("revenue"),
        )
        txn.merge(REVENUE, deltas.filter(F.col("order_count") > 0), rule)

    return publish_batches(
        deduplicate_stream(valid_orders, "order_id"), database, REVENUE, write_batch
    )


def stream_stock_levels(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Update stock levels per product as orders and purchases arrive."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    purchases = read_stream(tables, "purchases", database, batches)
    orders = read_stream(tables, "shop_orders", database, batches)
    process_available(
        stock_writer(read_opening_products(tables), purchases, orders, database)
    )
    return database.read(STOCK)


def stream_order_intake(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Validate orders as they arrive, deduct their stock, and return them at current prices."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    orders = read_stream(tables, "shop_orders", database, batches)
    process_available(order_intake_writer(orders, tables, database))
    feed_orders = read_load_outcome(database, catalog.ORDERS, generated=False)
    cost = F.when(accepted(), F.col("order_cost")).alias("order_cost")
    priced_orders = with_order_cost(feed_orders, database.read("products"))
    return priced_orders.select(
        "order_id", "customer_id", "product_id", cost, REJECT_REASON
    )


def stream_daily_revenue(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Maintain daily totals per payment method, updating them when late orders arrive."""
    tables = SourceTables(spark, source_dir)
    database = Database(spark, target_dir)
    orders = read_stream(tables, "shop_orders", database, batches)
    process_available(revenue_writer(orders, tables["products"], database))
    return database.read(REVENUE)
