"""Forecasts fitted on data before a start date and returned alongside actuals."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_crossed, date_sequence, timestamp_literal
from tallyhouse.hotel.revenue import occupancy, count_rooms_per_type
from tallyhouse.models import DECIMALS
from tallyhouse.shop.orders import get_dated_demand
from tallyhouse.sources.scratch import materialize

# Half-life of an order's weight when estimating its product's share of all orders.
SHARE_HALF_LIFE_WEEKS = 26
# Lookback window for the shop's overall order rate.
PACE_WEEKS = 4

# Half-lives of a night's weight: for level and trend, and for weekday and room type shares.
LEVEL_HALF_LIFE_WEEKS = 2
PATTERN_HALF_LIFE_WEEKS = 8
# Per-night damping factor for the occupancy trend.
TREND_DAMPING = 0.95


def product_demand(
    orders: DataFrame, products: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Return forecast and actual units per product for `weeks` weeks from `start`.

    A product's order rate is its long-run share of the shop's recent order rate, which is far more
    stable than its own recent history. The forecast is the median demand at that rate, since the
    median minimises absolute error. It is 0 for slow-moving products.
    """
    week = F.floor(days_crossed(F.lit(start), "order_date") / 7)
    is_past = week < 0
    quantity = F.col("product_quantity")
    horizon_end = timestamp_literal(start + timedelta(weeks=weeks))
    history = materialize(
        get_dated_demand(orders.filter(F.col("order_date") < horizon_end))
        .groupBy("product_id")
        .agg(
            F.sum(F.when(is_past, F.pow(2.0, week / SHARE_HALF_LIFE_WEEKS))).alias(
                "weight"
            ),
            F.count_if(week.between(-PACE_WEEKS, -1)).alias("recent_orders"),
            F.count_if(is_past).alias("orders"),
            F.sum(F.when(is_past, quantity)).alias("units"),
            F.max(F.when(is_past, quantity)).alias("largest"),
            F.array(*[F.sum(F.when(week == n, quantity)) for n in range(weeks)]).alias(
                "actual"
            ),
        )
    )
    weekly_orders = F.sum("recent_orders") / PACE_WEEKS
    rate_per_weight = (
        history.agg(F.try_divide(weekly_orders, F.sum("weight"))).first()[0] or 0.0
    )
    rate = F.col("weight") * rate_per_weight
    # Exclude the largest order so that a single outlier cannot skew the typical quantity.
    typical_quantity = (F.col("units") - F.col("largest") + 1) / F.col("orders")
    # Below a rate of ln 2, most weeks have no orders. Above it, the compound Poisson median is
    # approximately the mean minus just under half a typical order quantity.
    median = F.when(rate > math.log(2), (rate - 0.4) * typical_quantity).otherwise(0.0)
    return (
        products.join(history, "product_id", "left")
        .select(
            "*",
            F.posexplode(date_sequence(start, weeks, step=7)).alias(
                "ahead", "week_start"
            ),
        )
        .select(
            "product_id",
            "week_start",
            F.zeroifnull(F.get("actual", "ahead")).alias("actual_units"),
            F.round(median, DECIMALS).alias("forecast_units"),
        )
    )


def forecast_room_occupancy(
    bookings: DataFrame, rates: DataFrame, start: date, nights: int
) -> DataFrame:
    """Return forecast and actual occupied rooms per room type for `nights` nights from `start`.

    Hotel-wide occupancy is modelled as a level with a damped trend and weekday seasonality. It is
    allocated to room types by historical share, because small room types are too noisy to model
    separately. The fit uses all earlier nights, with exponentially decaying weights.
    """
    in_scope = bookings.filter(
        F.col("entry_date") < timestamp_literal(start + timedelta(nights))
    )
    [days_open] = in_scope.agg(days_crossed(F.min("entry_date"), F.lit(start))).first()
    lookback = max(days_open or 0, 0)
    occupancy_df = occupancy(in_scope, rates).select(
        "room_type", "night", "rooms_occupied"
    )
    calendar = (
        count_rooms_per_type(rates)
        .withColumn(
            "night",
            F.explode(date_sequence(start - timedelta(lookback), lookback + nights)),
        )
        .join(occupancy_df, ["room_type", "night"], "left")
        .withColumn("actual_rooms", F.zeroifnull("rooms_occupied"))
    )
    days_ahead = days_crossed(F.lit(start), "night")
    observed_rooms = F.when(days_ahead < 0, F.col("actual_rooms"))
    # Weight and regress by whole weeks so that weekday seasonality does not bias level and trend.
    week = F.floor(days_ahead / 7)
    weight = F.when(days_ahead < 0, F.pow(2.0, week / LEVEL_HALF_LIFE_WEEKS))
    weighted_rooms = observed_rooms * F.pow(2.0, week / PATTERN_HALF_LIFE_WEEKS)

    # These windows stay small: one row per night and room type, regardless of booking volume.
    def ewma(value: Column) -> Column:
        window = Window.partitionBy()
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    total_occupied = F.col("in_hotel")
    nightly_total = F.sum(observed_rooms).over(Window.partitionBy("night"))
    fitted = calendar.withColumn("in_hotel", nightly_total).withColumns(
        {
            "level": ewma(total_occupied),
            "mean_week": ewma(week),
            "covariance": ewma(week * total_occupied)
            - ewma(week) * ewma(total_occupied),
            "variance": F.round(ewma(week * week) - ewma(week) * ewma(week), DECIMALS),
            "weekday_share": _share_of_total(weighted_rooms, F.weekday("night")),
            "type_share": _share_of_total(weighted_rooms, F.col("room_type")),
        }
    )
    trend = F.zeroifnull(F.try_divide("covariance", 7 * F.col("variance")))
    days_since_level = days_ahead - (7 * F.col("mean_week") + 3)
    drift = trend * (1 - F.pow(TREND_DAMPING, days_since_level)) / (1 - TREND_DAMPING)
    weekly_total = 7 * (F.col("level") + drift)
    forecast = F.greatest(
        weekly_total * F.col("weekday_share") * F.col("type_share"), F.lit(0.0)
    )
    return fitted.filter(days_ahead >= 0).select(
        "room_type",
        "night",
        "actual_rooms",
        F.round(F.least(forecast, "rooms_total"), DECIMALS).alias("forecast_rooms"),
    )


def _share_of_total(value: Column, group: Column) -> Column:
    group_window = Window.partitionBy(group)
    global_window = Window.partitionBy()
    return F.try_divide(
        F.sum(value).over(group_window), F.sum(value).over(global_window)
    )
