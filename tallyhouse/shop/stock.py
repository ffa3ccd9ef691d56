"""Stock levels. Purchases increase stock and orders decrease it; negative stock is allowed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.functions.money import amount, sum_or_zero, total
from tallyhouse.operators.feeds import once
from tallyhouse.operators.mutations import update_increment
from tallyhouse.shop.orders import with_price

# Internal column that preserves a product's opening stock once its `quantity` has been updated.
_OPENING = "_opening_quantity"


def restock(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the product table with purchased units added to `quantity`."""
    quantity_change = F.col("quantity_purchased")
    return update_increment(
        _with_opening_quantity(products),
        "quantity",
        purchases,
        "product_id",
        quantity_change,
    )


def deduct_stock(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the product table with ordered units subtracted from `quantity`."""
    quantity_change = -F.col("product_quantity").cast("bigint")
    return update_increment(
        _with_opening_quantity(products),
        "quantity",
        orders,
        "product_id",
        quantity_change,
    )


def reset_to_opening_stock(products: DataFrame) -> DataFrame:
    """Reset `quantity` to the opening stock. `products` must be read with its internal columns."""
    opening_quantity = F.col(_OPENING).alias("quantity")
    return _with_opening_quantity(products).select(
        "product_id", "product_name", "unit_price", opening_quantity
    )


def union_movements(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Union purchases and orders without deduplicating, keyed by `is_order` and `movement_id`."""
    incoming = purchases.select(
        F.lit(False).alias("is_order"),
        F.col("transaction_id").alias("movement_id"),
        "product_id",
        F.col("quantity_purchased").cast("bigint").alias("units"),
        F.col("purchase_date").alias("moved_at"),
    )
    outgoing = orders.select(
        F.lit(True).alias("is_order"),
        F.col("order_id").alias("movement_id"),
        "product_id",
        F.col("product_quantity").cast("bigint").alias("units"),
        F.col("order_date").alias("moved_at"),
    )
    return incoming.unionByName(outgoing).filter(
        F.isnotnull("product_id") & F.isnotnull("units")
    )


def units_purchased() -> Column:
    """Return an aggregate expression that sums the purchased units in a group of movements."""
    return sum_or_zero(F.when(~F.col("is_order"), F.col("units")))


def units_ordered() -> Column:
    """Return an aggregate expression that sums the ordered units in a group of movements."""
    return sum_or_zero(F.when(F.col("is_order"), F.col("units")))


def compute_purchase_values(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate purchases and value each at the product's current unit price."""
    unique_purchases = once(
        purchases, "transaction_id", "product_id", "quantity_purchased"
    )
    return with_price(unique_purchases, products).select(
        *unique_purchases.columns,
        F.col("unit_price").alias("cost_price"),
        amount(F.col("unit_price") * F.col("quantity_purchased")).alias("total_cost"),
    )


def compute_stock_levels(
    products: DataFrame, purchases: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each product's opening stock, units purchased and ordered, and closing stock."""
    totals = _with_movement_totals(
        products, union_movements(purchases, orders).drop("moved_at")
    )
    return totals.select(
        "product_id",
        F.col("quantity").alias("opening_stock"),
        "units_purchased",
        "units_ordered",
        F.col("stock").alias("closing_stock"),
    )


def compute_reorder_quantities(
    products: DataFrame,
    purchases: DataFrame,
    orders: DataFrame,
    today: date,
    history_days: int,
    cover_days: int,
) -> DataFrame:
    """Compute units to buy for `cover_days` of stock, at mean demand over the last `history_days`."""
    is_recent = truncate_to_day("moved_at").between(
        today - timedelta(history_days), today - timedelta(1)
    )
    movements = (
        union_movements(purchases, orders)
        .withColumn("recent", is_recent)
        .drop("moved_at")
    )
    is_recent_demand = F.col("recent") & F.col("is_order") & (F.col("units") > 0)
    recent_units = F.sum(F.when(is_recent_demand, F.col("units")))
    totals = _with_movement_totals(products, movements, recent_units=recent_units)
    target_stock = F.expr(
        f"(recent_units * {cover_days} + {history_days - 1}) DIV {history_days}"
    )
    return (
        totals.withColumn("units_to_buy", target_stock - F.col("stock"))
        .filter(F.col("stock") < target_stock)
        .select(
            "product_id",
            "stock",
            "recent_units",
            "units_to_buy",
            total(F.col("units_to_buy") * F.col("unit_price")).alias("cost"),
        )
    )


def build_daily_ledger(
    products: DataFrame, purchases: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute units in and out, closing stock and its value per product and day with movements."""
    daily_totals = (
        union_movements(purchases, orders)
        .filter(F.isnotnull("moved_at"))
        .distinct()
        .groupBy("product_id", truncate_to_day("moved_at").alias("stock_day"))
        .agg(units_purchased().alias("units_in"), units_ordered().alias("units_out"))
    )
    # Each window partition has at most one row per day, even for high-volume products.
    day_window = Window.partitionBy("product_id").orderBy("stock_day")
    closing_stock = F.col("quantity") + F.sum(
        F.col("units_in") - F.col("units_out")
    ).over(day_window)
    return (
        daily_totals.join(products, "product_id")
        .withColumn("closing_stock", closing_stock)
        .withColumn("stock_value", total(F.col("closing_stock") * F.col("unit_price")))
        .select(*daily_totals.columns, "closing_stock", "stock_value")
    )


def _with_opening_quantity(products: DataFrame) -> DataFrame:
    available_columns = [
        name for name in (_OPENING, "quantity") if name in products.columns
    ]
    return products.withColumn(_OPENING, F.coalesce(*available_columns))


def _with_movement_totals(
    products: DataFrame, movements: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Add each product's movement totals, defaulting to 0, and the resulting `stock`."""
    aggs = {
        "units_purchased": units_purchased(),
        "units_ordered": units_ordered(),
        **extra_aggs,
    }
    totals = (
        movements.distinct()
        .groupBy("product_id")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return (
        products.join(totals, "product_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in aggs})
        .withColumn(
            "stock",
            F.col("quantity") + F.col("units_purchased") - F.col("units_ordered"),
        )
    )
