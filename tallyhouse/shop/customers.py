"""Customer analytics: demographics, revenue, RFM scoring and retention."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.catalog import GENDERS
from tallyhouse.functions.dates import (
    current_time,
    days_crossed,
    truncate_to_month,
    months_crossed,
    timestamp_literal,
    years_crossed,
)
from tallyhouse.functions.money import sum_money, sum_or_zero, total
from tallyhouse.functions.text import is_one_of, normalize_label
from tallyhouse.operators.running import running_sum, with_running_measures
from tallyhouse.operators.subtotals import aggregate_grouping_sets
from tallyhouse.shop.orders import compute_sales
from tallyhouse.sources.scratch import materialize

UNKNOWN = "unknown"
AGE_BANDS = ((0, 29), (30, 44), (45, 59), (60, 120))
MAX_RFM_SCORE = 5
# HyperLogLog sketches use 2**14 registers, for a standard error below one percent.
_SKETCH_BITS = 14


def current_age(as_of: datetime | None = None) -> Column:
    """Return the age a customer turns in the year of `as_of`, even before their birthday."""
    return years_crossed("date_of_birth", current_time(as_of))


def compute_ages(
    profiles: DataFrame, contacts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return every customer with their name and age."""
    return profiles.join(contacts, "contact_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "date_of_birth",
        current_age(as_of).alias("current_age"),
    )


def find_lapsed_customers(
    profiles: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the IDs of customers who signed up before `cutoff` and have not ordered since it."""
    active_customers = (
        orders.filter(F.col("order_date") >= timestamp_literal(cutoff))
        .select("customer_id")
        .distinct()
    )
    existing_customers = profiles.filter(
        F.col("sign_up_date") < timestamp_literal(cutoff)
    ).select("customer_id")
    return existing_customers.join(active_customers, "customer_id", "left_anti")


def compute_rfm_metrics(
    orders: DataFrame, products: DataFrame, profiles: DataFrame, today: date
) -> DataFrame:
    """Compute `recency_days`, `order_count` and `spend` for each customer with sales."""
    return (
        compute_sales(
            orders.filter(F.isnotnull("order_date")),
            products,
            "customer_id",
            "order_date",
        )
        .groupBy("customer_id")
        .agg(
            days_crossed(F.max("order_date"), F.lit(today)).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_money("revenue").alias("spend"),
        )
        .join(profiles.select("customer_id"), "customer_id")
    )


def compute_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add quintile scores from 1 to 5 to the output of `compute_rfm_metrics`.

    A score depends on the share of customers with a strictly worse value. Only distinct values
    are ranked, which gives the exact threshold for each score. Customers are then compared with
    these thresholds, avoiding a sort or join of the customer rows.
    """
    metric_exprs = {
        "r_score": total(-F.col("recency_days")),
        "f_score": total("order_count"),
        "m_score": F.col("spend"),
    }
    rfm_metrics = materialize(rfm_metrics)
    histogram = (
        rfm_metrics.select(
            F.posexplode(F.array(*metric_exprs.values())).alias("measure", "merit")
        )
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("equal"))
    )
    score = F.expr(
        f"1 + (reached - equal) * {MAX_RFM_SCORE} DIV {max(rfm_metrics.count(), 1)}"
    )
    thresholds = (
        with_running_measures(
            histogram, ["measure"], ["merit"], reached=running_sum("equal")
        )
        .groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("floor"))
        .collect()  # at most one row per measure and score
    )
    scores = {}
    for index, (name, metric) in enumerate(metric_exprs.items()):
        candidate_scores = [
            F.when(metric >= row.floor, row.score)
            for row in thresholds
            if row.measure == index
        ]
        scores[name] = F.array_max(F.array(F.lit(1), *candidate_scores))
    return rfm_metrics.withColumns(scores)


def revenue_by_location(
    orders: DataFrame, products: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Aggregate revenue by state, by country and overall.

    Each customer is attributed to one location: the first alphabetically by country and state.
    """
    location_columns = ["country_name", "state_name"]
    customer_locations = (
        addresses.select(
            "customer_id",
            *[normalize_label(name).alias(name) for name in location_columns],
        )
        .dropna()
        .groupBy("customer_id")
        .agg(F.min(F.struct(*location_columns)).alias("home"))
        .select("customer_id", "home.*")
    )
    customer_sales = _sales_per_customer(orders, products).join(
        customer_locations, "customer_id", "left"
    )
    grouping_sets = {
        "state": location_columns,
        "country": ["country_name"],
        "total": [],
    }
    return _revenue_subtotals(
        customer_sales.fillna(UNKNOWN, location_columns), grouping_sets
    )


def revenue_by_demographics(
    orders: DataFrame,
    products: DataFrame,
    profiles: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Aggregate revenue by age band and gender, labelling subtotals as 'all'."""
    age = current_age(as_of)
    age_band_cases = [
        F.when(age.between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    ]
    gender_cases = [F.when(is_one_of("gender", [gender]), gender) for gender in GENDERS]
    demographics = profiles.select(
        "customer_id",
        F.coalesce(*age_band_cases, F.lit(UNKNOWN)).alias("age_band"),
        F.coalesce(*gender_cases, F.lit(UNKNOWN)).alias("gender"),
    )
    customer_sales = _sales_per_customer(orders, products).join(
        demographics, "customer_id"
    )
    grouping_sets = {
        "both": ["age_band", "gender"],
        "age": ["age_band"],
        "gender": ["gender"],
        "all": [],
    }
    return (
        _revenue_subtotals(customer_sales, grouping_sets)
        .drop("grain")
        .fillna("all", grouping_sets["both"])
    )


def compute_cohort_retention(profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that orders in each month from sign-up on."""
    customer_cohorts = profiles.filter(F.isnotnull("sign_up_date")).select(
        "customer_id", truncate_to_month("sign_up_date").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        orders.select(
            "customer_id", truncate_to_month("order_date").alias("order_month")
        )
        .distinct()
        .join(customer_cohorts, "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .withColumn("months_since", months_crossed("cohort_month", "order_month"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def estimate_monthly_buyers(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, over a rolling three-month window and to date.

    Orders are scanned once to build monthly HyperLogLog sketches, then merged for longer periods.
    """
    sketches = (
        orders.filter(F.isnotnull("customer_id") & F.isnotnull("order_date"))
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"))
    )
    month_window = Window.orderBy(F.year("order_month") * 12 + F.month("order_month"))

    def estimate_buyers_since(month_offset: int) -> Column:
        range_window = month_window.rangeBetween(month_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(range_window))

    return sketches.select(
        "order_month",
        F.hll_sketch_estimate("sketch").alias("buyers"),
        estimate_buyers_since(-2).alias("buyers_3_months"),
        estimate_buyers_since(Window.unboundedPreceding).alias("buyers_to_date"),
    )


def _sales_per_customer(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pre-aggregate sales to one row per customer, avoiding a distinct count downstream."""
    return (
        compute_sales(orders, products, "customer_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def _revenue_subtotals(
    customer_sales: DataFrame, grouping_sets: dict[str, list[str]]
) -> DataFrame:
    return aggregate_grouping_sets(
        customer_sales,
        grouping_sets,
        order_count=sum_or_zero("orders"),
        customer_count=F.count("customer_id"),
        revenue=total(F.sum("revenue")),
    )
