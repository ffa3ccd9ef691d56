"""Order fulfilment computed from individual stock movements, tolerant of skewed product keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.replay import replay_without_overdraft
from tallyhouse.operators.running import (
    last_non_null,
    running_count,
    running_sum,
    with_running_measures,
)
from tallyhouse.shop.stock import union_movements
from tallyhouse.sources.scratch import materialize

# Purchases sort before orders when timestamps tie.
MOVEMENT_ORDER = ("moved_at", "is_order", "movement_id")

# Phases of a product's timeline, in sort order.
_OPENING, _MOVEMENT, _BEYOND_SUPPLY = range(3)


def find_stockouts(
    products: DataFrame, purchases: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find each product's periods of negative stock and the lowest stock level in each."""
    running_stock = with_running_measures(
        _with_marker_rows(
            _dated_movements(purchases, orders), products, {_OPENING: F.col("quantity")}
        ),
        ["product_id"],
        ["phase", *MOVEMENT_ORDER],
        stock=running_sum(_signed_units()),
        known=running_count(F.col("phase") == _OPENING),
        moves=running_count(F.col("phase") == _MOVEMENT),
    )
    is_stockout = F.col("stock") < 0
    was_stockout = (F.col("moves") > 1) & (F.col("stock") - _signed_units() < 0)
    # A period includes the movements that leave stock negative and the one that ends the stockout.
    stockout_movements = materialize(
        running_stock.filter(
            (F.col("known") > 0) & (F.col("moves") > 0) & (is_stockout | was_stockout)
        ).select(
            "product_id", *MOVEMENT_ORDER, "stock", (~was_stockout).alias("starts")
        )
    )
    movements_with_period = with_running_measures(
        stockout_movements,
        ["product_id"],
        MOVEMENT_ORDER,
        period=running_count(F.col("starts")),
    )
    return movements_with_period.groupBy(
        "product_id", F.col("period").cast("int").alias("period_number")
    ).agg(
        F.min("moved_at").alias("started_at"),
        F.max(F.when(~is_stockout, F.col("moved_at"))).alias("ended_at"),
        F.min("stock").alias("lowest_stock"),
        F.count_if("is_order").alias("order_count"),
    )


def allocate_fifo(
    products: DataFrame, purchases: DataFrame, orders: DataFrame
) -> DataFrame:
    """Allocate supply to orders on a first-in, first-out basis.

    Each supply and order covers an interval of the product's cumulative units. Every interval
    start begins an allocation between the supply and the order covering that offset, which avoids
    comparing each order with all purchases.
    """
    markers = {_OPENING: F.greatest("quantity", F.lit(0)), _BEYOND_SUPPLY: F.lit(None)}
    is_order = F.col("is_order")
    units = F.col("units")
    running_totals = with_running_measures(
        _with_marker_rows(_dated_movements(purchases, orders), products, markers),
        ["product_id"],
        ["phase", *MOVEMENT_ORDER],
        supplied=running_sum(F.when(~is_order, units)),
        demanded=running_sum(F.when(is_order, units)),
        known=running_count(F.col("phase") == _OPENING),
    )
    cumulative_units = F.when(is_order, F.col("demanded")).otherwise(F.col("supplied"))
    intervals = materialize(
        running_totals.filter((F.col("known") > 0) & ~units.eqNullSafe(0)).select(
            "product_id",
            "phase",
            "is_order",
            "movement_id",
            (cumulative_units - F.zeroifnull(units)).alias("start"),
            F.when(units.isNotNull(), cumulative_units).alias("end"),
        )
    )
    matched_intervals = with_running_measures(
        intervals,
        ["product_id"],
        ["start", "is_order"],
        supply=last_non_null(
            F.when(~is_order, F.struct("phase", "movement_id", "end"))
        ),
        order=last_non_null(F.when(is_order, F.struct("movement_id", "end"))),
    )
    supply_phase = F.col("supply.phase")
    supply_kind = F.when(supply_phase == _OPENING, "opening").when(
        supply_phase == _MOVEMENT, "purchase"
    )
    return matched_intervals.filter(F.col("order.end") > F.col("start")).select(
        F.col("order.movement_id").alias("order_id"),
        supply_kind.otherwise("unfilled").alias("supply_kind"),
        F.col("supply.movement_id").alias("transaction_id"),
        "product_id",
        (F.least("supply.end", "order.end") - F.col("start")).alias("units"),
    )


def fill_from_stock(
    products: DataFrame, purchases: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return whether each order can be `filled` without overselling, and the remaining stock."""
    matched_movements = lookup(
        _dated_movements(purchases, orders), products, ["product_id"], "inner"
    )
    stock_changes = matched_movements.select(
        "product_id", *MOVEMENT_ORDER, _signed_units().alias("change"), "quantity"
    )
    replayed = replay_without_overdraft(
        stock_changes, "product_id", MOVEMENT_ORDER, "change", "quantity"
    )
    return replayed.filter("is_order").select(
        F.col("movement_id").alias("order_id"),
        "product_id",
        F.col("applied").alias("filled"),
        F.col("balance").alias("stock_after"),
    )


def _dated_movements(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    is_valid = (F.col("units") > 0) & F.isnotnull("moved_at")
    return union_movements(purchases, orders).filter(is_valid).distinct()


def _signed_units() -> Column:
    return F.when(F.col("is_order"), -F.col("units")).otherwise(F.col("units"))


def _with_marker_rows(
    movements: DataFrame, products: DataFrame, markers: dict[int, Column]
) -> DataFrame:
    """Add one supply row per product for each entry in `markers`, which maps phases to units.

    This avoids joining movements to the product table: opening stock enters the running sum like
    a purchase, and unknown products can be identified by their missing opening row.
    """
    timeline = movements.withColumn("phase", F.lit(_MOVEMENT))
    for phase, units in markers.items():
        marker_rows = products.select(
            "product_id",
            F.lit(phase).alias("phase"),
            F.lit(False).alias("is_order"),
            units.cast("bigint").alias("units"),
        )
        timeline = timeline.unionByName(marker_rows, allowMissingColumns=True)
    return timeline
