"""Customer reports: demographics, spend and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import EXTRACT_TIME
from tallyhouse.plans.parents import read_parent_table
from tallyhouse.shop import customers
from tallyhouse.sources.tables import SourceDir, SourceTables


def customer_age(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each customer's name and age."""
    tables = SourceTables(spark, source_dir)
    return customers.compute_ages(
        tables["customer_profiles"], tables["contacts"], as_of
    )


def customer_rfm_scores(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and monetary value."""
    tables = SourceTables(spark, source_dir)
    rfm_metrics = customers.compute_rfm_metrics(
        tables["shop_orders"],
        tables["products"],
        _read_customer_profiles(tables),
        as_of.date(),
    )
    return customers.compute_rfm_scores(rfm_metrics)


def revenue_by_geography(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Aggregate revenue by country and state, attributing each order to a single address."""
    tables = SourceTables(spark, source_dir)
    return customers.revenue_by_location(
        tables["shop_orders"], tables["products"], tables["customer_addresses"]
    )


def revenue_by_age_and_gender(
    spark: SparkSession, source_dir: SourceDir, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate revenue by age band and gender, with all subtotals."""
    tables = SourceTables(spark, source_dir)
    return customers.revenue_by_demographics(
        tables["shop_orders"],
        tables["products"],
        _read_customer_profiles(tables),
        as_of,
    )


def signup_cohort_retention(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that orders in each later month."""
    tables = SourceTables(spark, source_dir)
    return customers.compute_cohort_retention(
        _read_customer_profiles(tables), tables["shop_orders"]
    )


def approx_monthly_buyers(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Estimate distinct buyers per month, per three-month window and to date."""
    return customers.estimate_monthly_buyers(
        SourceTables(spark, source_dir)["shop_orders"]
    )


def _read_customer_profiles(tables: SourceTables) -> DataFrame:
    return read_parent_table(tables, "customer_profiles")
