"""Order costs and delivery status. Costs use the current unit price."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.functions.money import amount, sum_money, total
from tallyhouse.operators.feeds import once
from tallyhouse.operators.mutations import with_computed_columns

# Defined as SQL so it can be stored as a table's computed column. An order is in transit from
# its delivery time until that day ends, and one without a delivery date counts as delivered.
ORDER_STATUS = (
    "CASE WHEN delivery_date > run_time THEN 'Pending'"
    " WHEN datediff(run_time, delivery_date) = 0 THEN 'In-Transit'"
    " ELSE 'Delivered' END"
)


def with_price(df: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Add the `unit_price` of each row's product."""
    return df.join(products.select("product_id", "unit_price"), "product_id", how)


def with_order_cost(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add `order_cost`, which is null for an unknown product or a missing quantity."""
    cost = amount(F.col("unit_price") * F.col("product_quantity"))
    return with_price(orders, products).select(
        *orders.columns, cost.alias("order_cost")
    )


def build_order_ledger(
    orders: DataFrame, products: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Deduplicate orders and add `order_cost` and the `order_status` at `as_of`."""
    orders_with_cost = with_order_cost(once(orders, "order_id"), products)
    return with_computed_columns(
        orders_with_cost, {"order_status": ORDER_STATUS}, as_of
    )


def get_demand(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated orders with a product ID and positive quantity, keeping `extra_columns`."""
    valid_orders = orders.filter(
        (F.col("product_quantity") > 0) & F.isnotnull("product_id")
    )
    return once(
        valid_orders, "order_id", "product_id", "product_quantity", *extra_columns
    )


def get_dated_demand(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply `get_demand` to orders with a non-null `order_date`, keeping that column."""
    return get_demand(
        orders.filter(F.isnotnull("order_date")), "order_date", *extra_columns
    )


def compute_sales(
    orders: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the `get_demand` rows for known products, with each order's `revenue`."""
    priced_orders = with_price(get_demand(orders, *extra_columns), products, "inner")
    return priced_orders.withColumn(
        "revenue", F.col("unit_price") * F.col("product_quantity")
    )


def compute_backlog(orders: DataFrame, products: DataFrame, today: date) -> DataFrame:
    """Compute daily placed, delivered and open order counts and open value through `today`."""
    scheduled_orders = once(
        orders.filter(F.col("order_date") < F.col("delivery_date")),
        "order_id",
        "product_id",
        "product_quantity",
        "order_date",
        "delivery_date",
    )
    backlog_events = F.array(
        F.struct(truncate_to_day("order_date").alias("day"), F.lit(1).alias("step")),
        F.struct(
            truncate_to_day("delivery_date").alias("day"), F.lit(-1).alias("step")
        ),
    )
    value_change = F.col("unit_price") * (
        F.col("product_quantity").cast("bigint") * F.col("step")
    )
    daily_changes = (
        with_price(scheduled_orders, products)
        .select("unit_price", "product_quantity", F.inline(backlog_events))
        .filter(F.col("day") <= today)
        .groupBy("day")
        .agg(
            F.count_if(F.col("step") > 0).alias("placed"),
            F.count_if(F.col("step") < 0).alias("delivered"),
            sum_money(value_change).alias("value"),
        )
    )
    day_window = Window.orderBy(
        "day"
    )  # at most one row per day, regardless of order volume
    running_totals = daily_changes.withColumns(
        {
            "quiet_until": F.coalesce(
                F.date_sub(F.lead("day").over(day_window), 1), F.lit(today)
            ),
            "open_orders": F.sum(F.col("placed") - F.col("delivered")).over(day_window),
            "open_value": total(F.sum("value").over(day_window)),
        }
    )
    has_activity = F.col("report_day") == F.col("day")
    return running_totals.withColumn(
        "report_day", F.explode(F.sequence("day", "quiet_until"))
    ).select(
        "report_day",
        *[
            F.when(has_activity, F.col(name)).otherwise(0).alias(name)
            for name in ("placed", "delivered")
        ],
        "open_orders",
        "open_value",
    )
