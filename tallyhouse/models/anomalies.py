"""Anomaly scoring and ranking for payments."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_crossed
from tallyhouse.functions.money import amount
from tallyhouse.functions.text import concat_values
from tallyhouse.hotel.pricing import with_cost
from tallyhouse.models import DECIMALS
from tallyhouse.operators.feeds import once
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.scratch import materialize


def score_payment_anomalies(
    payments: DataFrame, bookings: DataFrame, rates: DataFrame, flagged_fraction: float
) -> DataFrame:
    """Add an anomaly `score` and rank (`place`), marking the top `flagged_fraction` as `flagged`.

    Each payment is bucketed into categorical features: amount relative to booking cost, timing
    relative to placement and check-in, and payer. A category's relative surprisal is
    log2(count of the feature's most common category / count of this category). The score is the
    L2 norm of the surprisals, so one extreme feature outweighs several mild ones. `reason` is the
    category with the highest surprisal.
    """
    priced_bookings = with_cost(bookings, rates).withColumnRenamed(
        "client_id", "booker_id"
    )
    features = _build_categorical_features()
    features_df = materialize(
        once(payments, "confirmation_id")
        .join(priced_bookings, "booking_id", "left")
        .select(
            *payments.columns,
            amount("cost").alias("booking_total_cost"),
            *[
                F.concat(F.lit(f"{name}: "), label).alias(name)
                for name, label in features.items()
            ],
        )
    )
    # Bucket widths grow in powers of two, so each feature has at most about 100 categories.
    max_count = F.max("count").over(Window.partitionBy("trait"))
    surprisal_df = materialize(
        features_df.select(F.posexplode(F.array(*features)).alias("trait", "label"))
        .dropna()
        .groupBy("trait", "label")
        .count()
        .select("label", F.log2(max_count / F.col("count")).alias("bits"))
    )
    for name in features:
        bits_col = f"{name}_bits"
        features_df = features_df.join(
            surprisal_df.toDF(name, bits_col), name, "left"
        ).fillna(0.0, [bits_col])
    max_surprisal = F.greatest(
        *[
            F.struct(F.col(f"{n}_bits").alias("bits"), F.col(n).alias("label"))
            for n in features
        ]
    )
    scored = features_df.select(
        *payments.columns,
        "booking_total_cost",
        F.round(F.sqrt(sum(F.col(f"{n}_bits") ** 2 for n in features)), DECIMALS).alias(
            "score"
        ),
        max_surprisal["label"].alias("reason"),
    )
    ranked = number_rows(
        scored.withColumn("descending", -F.col("score")),
        ["descending", "confirmation_id"],
        "place",
    )
    is_flagged = F.col("place") <= math.ceil((ranked.last or 0) * flagged_fraction)
    return ranked.rows.drop("descending").withColumn("flagged", is_flagged)


def _build_categorical_features() -> dict[str, Column]:
    """Return a category expression per feature, null where the required booking data is missing."""
    paid = F.col("amount_paid").cast("double")
    cost = F.col("cost").cast("double")
    log2_ratio = F.rint(F.log2(paid / cost))
    factor = F.pow(2.0, F.abs(log2_ratio)).try_cast("bigint")
    amount_bucket = (
        F.when(paid.isNull(), "missing")
        .when(paid <= 0, "not positive")
        .when(cost <= 0, "nothing to pay for")
        .when(
            log2_ratio > 0,
            concat_values(F.lit("about "), factor, F.lit(" times the cost")),
        )
        .when(
            log2_ratio < 0,
            concat_values(F.lit("about 1/"), factor, F.lit(" of the cost")),
        )
        .when(log2_ratio == 0, "about the cost")
    )
    payer_category = (
        F.when(F.isnull("booker_id"), "of an unknown booking")
        .when(F.isnull("client_id"), "missing")
        .when(F.col("client_id") == F.col("booker_id"), "the booker")
        .otherwise("someone else")
    )
    return {
        "amount": amount_bucket,
        "placement": _bucket_payment_timing("booking_placement_date"),
        "arrival": _bucket_payment_timing("entry_date"),
        "payer": payer_category,
    }


def _bucket_payment_timing(event_date_col: str) -> Column:
    days = days_crossed(event_date_col, "date_of_payment")
    lower_bound = F.pow(2.0, F.floor(F.log2(F.abs(days)))).cast("int")
    return (
        F.when(
            days > 0, concat_values(F.lit("paid "), lower_bound, F.lit("+ days after"))
        )
        .when(
            days < 0, concat_values(F.lit("paid "), lower_bound, F.lit("+ days before"))
        )
        .when(days == 0, "paid that day")
    )
