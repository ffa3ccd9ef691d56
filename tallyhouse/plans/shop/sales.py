"""Sales reports on orders and products."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.shop import orders, products
from tallyhouse.sources.tables import SourceDir, SourceTables


def order_ledger(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each order with its cost at current prices and its delivery status at `as_of`."""
    tables = SourceTables(spark, source_dir)
    return orders.build_order_ledger(tables["shop_orders"], tables["products"], as_of)


def delivery_backlog(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the daily count and value of orders awaiting delivery."""
    tables = SourceTables(spark, source_dir)
    return orders.compute_backlog(
        tables["shop_orders"], tables["products"], as_of.date()
    )


def product_abc_classes(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Classify products as A, B or C by their share of revenue."""
    tables = SourceTables(spark, source_dir)
    return products.assign_abc_classes(tables["products"], tables["shop_orders"])


def top_products_per_month(
    spark: SparkSession, source_dir: SourceDir, count: int = 10
) -> DataFrame:
    """List each month's top products by revenue, compared with the previous month."""
    tables = SourceTables(spark, source_dir)
    return products.rank_monthly_top_products(
        tables["shop_orders"], tables["products"], count
    )


def approx_best_sellers(
    spark: SparkSession, source_dir: SourceDir, min_share: float = 0.001
) -> DataFrame:
    """Find the products that account for at least `min_share` of orders, with estimated counts."""
    return products.estimate_best_sellers(
        SourceTables(spark, source_dir)["shop_orders"], min_share
    )


def frequent_product_sets(
    spark: SparkSession, source_dir: SourceDir, min_checkouts: int = 10
) -> DataFrame:
    """Find the sets of products that are frequently bought together."""
    return products.find_frequent_product_sets(
        SourceTables(spark, source_dir)["shop_orders"], min_checkouts
    )
