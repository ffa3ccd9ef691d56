"""Maintenance jobs for the shop's product catalogue and orders table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.operators.feeds import once
from tallyhouse.operators.referential import filter_deletable_keys, delete_parents
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.shop.orders import ORDER_STATUS
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import get_key_column
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import SourceDir, SourceTables


def delete_products_restricted(
    spark: SparkSession, source_dir: SourceDir, target_dir: str | None = None
) -> DataFrame:
    """Delete products that no order references, keeping their purchases with a null product id."""
    source = SourceTables(spark, source_dir, all_columns=True)
    database = Database(spark, target_dir)
    tables = {"products": source["products"], "purchases": source.once("purchases")}
    candidate_keys = tables["products"].select("product_id")
    keys_to_delete = materialize(
        filter_deletable_keys(source, catalog.SHOP, "products", candidate_keys)
    )
    with database.change() as change:
        change.replace_all(
            delete_parents(tables, catalog.SHOP, "products", keys_to_delete)
        )

    report = candidate_keys
    for feed in ("shop_orders", "purchases"):
        deduplicated = once(source[feed], get_key_column(feed), "product_id")
        counts = deduplicated.groupBy("product_id").agg(F.count("*").alias(feed))
        report = report.join(counts, "product_id", "left")
    is_deleted = F.isnull("shop_orders")
    return report.select(
        "product_id",
        F.when(is_deleted, "deleted").otherwise("refused").alias("outcome"),
        F.zeroifnull("shop_orders").alias("blocking_orders"),
        F.zeroifnull(F.when(is_deleted, F.col("purchases"))).alias(
            "purchases_detached"
        ),
    )


def alter_order_columns(
    spark: SparkSession,
    source_dir: SourceDir,
    target_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Add a computed `order_status` column to the orders table and drop `payment_means`.

    Neither schema change rewrites data files. The status is evaluated on read, as of each
    reader's run time.
    """
    database = Database(spark, target_dir)
    table = catalog.ORDERS.name
    if table not in database:
        with database.change() as change:
            change.replace(table, SourceTables(spark, source_dir).once(table))
    if not database.has_run("alter order columns"):
        with database.change("alter order columns") as change:
            change.add_computed_column(table, "order_status", ORDER_STATUS)
            change.drop_column(table, "payment_means")
    return database.read(table, as_of)
