"""Inventory reports: stock levels, valuation and stockouts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.shop import fulfilment, stock
from tallyhouse.sources.tables import SourceDir, SourceTables


def stock_levels(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Recompute every product's stock from its opening quantity and all movements."""
    return stock.compute_stock_levels(*_read_stock_tables(spark, source_dir))


def purchase_cost(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the value of each restocking purchase at the current unit price."""
    tables = SourceTables(spark, source_dir)
    return stock.compute_purchase_values(tables["purchases"], tables["products"])


def daily_stock_ledger(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Return daily stock movements and closing stock for each product."""
    return stock.build_daily_ledger(*_read_stock_tables(spark, source_dir))


def reorder_list(
    spark: SparkSession,
    source_dir: SourceDir,
    as_of: datetime = EXTRACT_TIME,
    history_days: int = 28,
    cover_days: int = 14,
) -> DataFrame:
    """List the products that are low on stock given recent demand, with reorder quantities."""
    tables = _read_stock_tables(spark, source_dir)
    return stock.compute_reorder_quantities(
        *tables, as_of.date(), history_days, cover_days
    )


def stockout_periods(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find the periods in which a product was oversold, and by how much."""
    return fulfilment.find_stockouts(*_read_stock_tables(spark, source_dir))


def fifo_stock_allocation(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Allocate purchased stock to orders in FIFO order and report any unallocated units."""
    return fulfilment.allocate_fifo(*_read_stock_tables(spark, source_dir))


def fill_orders_from_stock(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Report which orders could have been fulfilled without overselling."""
    return fulfilment.fill_from_stock(*_read_stock_tables(spark, source_dir))


def read_opening_products(tables: SourceTables) -> DataFrame:
    """Read products with their opening stock, even if loads have changed the stored quantity."""
    return stock.reset_to_opening_stock(tables.with_all_columns()["products"])


def _read_stock_tables(
    spark: SparkSession, source_dir: SourceDir
) -> tuple[DataFrame, ...]:
    tables = SourceTables(spark, source_dir)
    return read_opening_products(tables), tables["purchases"], tables["shop_orders"]
