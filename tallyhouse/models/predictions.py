"""Predict booking cancellations and delivery times, training on records placed before a cutoff."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_crossed, timestamp_literal
from tallyhouse.hotel.bookings import is_cancelled
from tallyhouse.models import DECIMALS
from tallyhouse.models.effects import fit_effects
from tallyhouse.operators.feeds import once

# Factors in fit order, with pseudo-counts (the row count at which an effect is shrunk by half).
CANCELLATION_FACTORS = {"room_type": 100, "time_of_day": 100, "client_id": 10}
DELIVERY_FACTORS = {"payment_means": 20, "order_size": 20, "product_id": 0.25}


def predict_cancellation_risk(
    bookings: DataFrame, rates: DataFrame, cutoff: date
) -> DataFrame:
    """Return the cancellation `probability` and outcome of bookings placed on or after `cutoff`.

    The model uses the room type, the time of day of placement, and the client's booking history.
    """
    placed_at = F.col("booking_placement_date")
    features_df = bookings.join(rates, "room_id", "left").withColumns(
        {
            "time_of_day": F.floor(F.hour(placed_at) / 3),
            "outcome": is_cancelled().cast("int"),
        }
    )
    model = fit_effects(
        features_df.filter(placed_at < timestamp_literal(cutoff)),
        "outcome",
        CANCELLATION_FACTORS,
        multiplicative=True,
    )
    return model.predict(
        features_df.filter(placed_at >= timestamp_literal(cutoff))
    ).select(
        "booking_id",
        is_cancelled().alias("cancelled"),
        F.round(F.least("prediction", F.lit(1.0)), DECIMALS).alias("probability"),
    )


def delivery_days(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted and actual delivery days for orders placed on or after `cutoff`.

    The model uses the payment method, order size and product. It is fitted on a log scale, which
    limits the impact of outliers such as a mistyped year while still capturing slow products.
    """
    order_date = F.col("order_date")
    quantity = F.col("product_quantity")
    actual = F.when(
        order_date < F.col("delivery_date"), days_crossed(order_date, "delivery_date")
    )
    # Log-scale bucketing keeps small quantities separate and groups large ones together.
    order_size = F.round(4 * F.log2(quantity)).cast("int")

    def build_features(df: DataFrame) -> DataFrame:
        features_df = df.withColumns({"actual_days": actual, "order_size": order_size})
        return once(features_df, "order_id", "actual_days", *DELIVERY_FACTORS)

    train_df = build_features(
        orders.filter((order_date < timestamp_literal(cutoff)) & actual.isNotNull())
    )
    log_days = F.log1p("actual_days")
    model = fit_effects(train_df.withColumn("days", log_days), "days", DELIVERY_FACTORS)
    return model.predict(
        build_features(orders.filter(order_date >= timestamp_literal(cutoff)))
    ).select(
        "order_id",
        "actual_days",
        F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), DECIMALS).alias(
            "predicted_days"
        ),
    )
