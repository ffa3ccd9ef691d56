"""Product analytics: ABC classification, best sellers and market basket analysis."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.money import total
from tallyhouse.operators.feeds import once
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.ranking import top_rows_per_key
from tallyhouse.operators.running import (
    running_count,
    running_sum,
    with_running_measures,
)
from tallyhouse.shop.orders import get_dated_demand, get_demand, with_price
from tallyhouse.sources.scratch import materialize

# Cumulative revenue cutoffs for classes A and B, as percentages of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

# Per-partition sketches are first merged into this many groups, so no task reads all of them.
_SKETCH_GROUPS = 64


def assign_abc_classes(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank all products by revenue and classify each by the revenue share of those above it."""
    units_sold = (
        get_demand(orders)
        .groupBy("product_id")
        .agg(F.sum("product_quantity").alias("units"))
    )
    revenue = total(F.greatest("unit_price", F.lit(0)) * F.zeroifnull("units"))
    product_revenue = materialize(
        products.join(units_sold, "product_id", "left").select(
            "product_id", revenue.alias("revenue")
        )
    )
    ranked = with_running_measures(
        product_revenue.withColumn("descending", -F.col("revenue")),
        [],
        ["descending", "product_id"],
        place=running_count(),
        reached=running_sum("revenue"),
    ).withColumns(
        {
            "revenue_before": total(F.col("reached") - F.col("revenue")),
            "overall": product_revenue.agg(F.sum("revenue")).scalar(),
        }
    )
    scaled_revenue_before = F.col("revenue_before") * 100
    total_revenue = F.col("overall")
    abc_class = (
        F.when(scaled_revenue_before < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_revenue_before < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id", "revenue", "place", "revenue_before", abc_class.alias("abc_class")
    )


def rank_monthly_top_products(
    orders: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return each month's `top_n` products by revenue, with their previous month's revenue."""
    monthly_units = (
        get_dated_demand(orders)
        .groupBy(truncate_to_month("order_date").alias("order_month"), "product_id")
        .agg(F.sum("product_quantity").alias("units"))
    )
    month_window = Window.partitionBy("product_id").orderBy(
        "order_month"
    )  # one row per month
    sold_last_month = F.lag("order_month").over(month_window) == F.add_months(
        "order_month", -1
    )
    previous_revenue = F.when(
        sold_last_month, F.lag("revenue").over(month_window)
    ).otherwise(0)
    monthly_revenue = (
        with_price(monthly_units, products, "inner")
        .withColumn("revenue", total(F.col("units") * F.col("unit_price")))
        .withColumn("previous_revenue", total(previous_revenue))
    )
    sort_order = [F.desc("revenue"), F.asc("product_id")]
    return top_rows_per_key(monthly_revenue, ["order_month"], sort_order, top_n).select(
        "order_month", "place", "product_id", "units", "revenue", "previous_revenue"
    )


def estimate_best_sellers(orders: DataFrame, min_share: float) -> DataFrame:
    """Estimate which products have at least `min_share` of orders, using a frequent-items sketch.

    A sketch tracking n items has an error below 4/n of the total count. It is sized for an error
    of one tenth of `min_share`, and the threshold is lowered by the same amount to avoid false
    negatives.
    """
    max_error = min_share / 10
    max_items_tracked = math.ceil(4 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    sketches = (
        once(orders.filter(F.isnotnull("product_id")), "order_id", "product_id")
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("orders"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    merged_sketch = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("orders").alias("total_orders"),
    )
    top_products = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketch.select(
        top_products.alias("product_id", "estimated_orders"), "total_orders"
    ).filter(
        F.col("estimated_orders") >= F.col("total_orders") * (min_share - max_error)
    )


def find_frequent_product_sets(orders: DataFrame, min_checkouts: int) -> DataFrame:
    """Find the product sets that appear in at least `min_checkouts` checkouts.

    A checkout is a group of orders with the same customer and order timestamp.
    """
    checkout_keys = ["customer_id", "order_date"]
    order_lines = orders.filter(F.col("product_quantity") > 0).dropna(
        subset=[*checkout_keys, "product_id"]
    )
    return frequent_itemsets(
        order_lines, checkout_keys, "product_id", min_checkouts
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("basket_count").alias("checkout_count"),
        "support",
    )
