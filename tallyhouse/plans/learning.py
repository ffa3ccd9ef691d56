"""Machine learning jobs. Predictive models train on data before a cutoff and score later data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.hotel.pricing import get_rates_from_tables
from tallyhouse.models import (
    anomalies,
    forecasts,
    predictions,
    recommendations,
    segments,
)
from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.parents import read_parent_table
from tallyhouse.shop.customers import compute_rfm_metrics
from tallyhouse.sources.tables import SourceDir, SourceTables


def predict_cancellations(
    spark: SparkSession, source_dir: SourceDir, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict the cancellation probability of each booking placed on or after `cutoff`."""
    tables = SourceTables(spark, source_dir)
    return predictions.predict_cancellation_risk(
        tables["bookings"], get_rates_from_tables(tables), cutoff
    )


def predict_delivery_days(
    spark: SparkSession, source_dir: SourceDir, cutoff: date = date(2023, 11, 1)
) -> DataFrame:
    """Predict the delivery time in days for each order placed on or after `cutoff`."""
    return predictions.delivery_days(
        SourceTables(spark, source_dir)["shop_orders"], cutoff
    )


def forecast_product_demand(
    spark: SparkSession,
    source_dir: SourceDir,
    cutoff: date = date(2023, 12, 25),
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly demand per product, starting at `cutoff`."""
    tables = SourceTables(spark, source_dir)
    return forecasts.product_demand(
        tables["shop_orders"], tables["products"], cutoff, weeks
    )


def forecast_occupancy(
    spark: SparkSession,
    source_dir: SourceDir,
    cutoff: date = date(2023, 12, 31),
    nights: int = 28,
) -> DataFrame:
    """Forecast the occupied rooms per room type and night, starting at `cutoff`."""
    tables = SourceTables(spark, source_dir)
    return forecasts.forecast_room_occupancy(
        tables["bookings"], get_rates_from_tables(tables), cutoff, nights
    )


def recommend_products(
    spark: SparkSession,
    source_dir: SourceDir,
    cutoff: date = date(2023, 11, 1),
    count: int = 5,
) -> DataFrame:
    """Recommend products to each customer, excluding those they bought before `cutoff`."""
    tables = SourceTables(spark, source_dir)
    training_orders = tables["shop_orders"].filter(
        F.col("order_date") < timestamp_literal(cutoff)
    )
    customers = read_parent_table(tables, "customer_profiles")
    interactions = recommendations.get_customer_product_pairs(
        training_orders, tables["products"], customers
    )
    return recommendations.recommend(interactions, count)


def segment_customers(
    spark: SparkSession,
    source_dir: SourceDir,
    as_of: datetime = EXTRACT_TIME,
    count: int = 5,
) -> DataFrame:
    """Cluster customers who have orders by recency, frequency and monetary value (RFM)."""
    tables = SourceTables(spark, source_dir)
    customers = read_parent_table(tables, "customer_profiles")
    rfm_metrics = compute_rfm_metrics(
        tables["shop_orders"], tables["products"], customers, as_of.date()
    )
    return segments.segment(rfm_metrics, count)


def flag_unusual_payments(
    spark: SparkSession, source_dir: SourceDir, flagged_share: float = 0.01
) -> DataFrame:
    """Rank all payments by anomaly score, and flag the top `flagged_share` for review."""
    tables = SourceTables(spark, source_dir)
    return anomalies.score_payment_anomalies(
        tables["booking_payments"],
        tables["bookings"],
        get_rates_from_tables(tables),
        flagged_share,
    )
