"""Stage seed data for a new shop from an address book and an external sales database."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import add_weeks, add_years, current_time
from tallyhouse.functions.money import amount
from tallyhouse.functions.text import concat_values
from tallyhouse.operators.numbering import join_by_position, number_rows
from tallyhouse.operators.ranking import first_rows

# An inclusive (first, last) range of IDs.
IdRange = tuple[int, int]

# Seed defaults: the first product's opening stock, the first product ID ordered, the standard and
# bulk quantities of a starter order, and the IDs of customers who order in bulk.
FIRST_OPENING_STOCK = 100
FIRST_STARTER_PRODUCT = 2
STARTER_QUANTITY = 2
BULK_QUANTITY = 3
BULK_BUYER_ID_RANGE = (100, 130)

_PRICE_ORDER = ("l_partkey", "unit_price")


def stage_people(contacts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join profiles to their contact details, renaming `customer_id` to `source_id`."""
    return profiles.join(contacts, "contact_id").select(
        F.col("customer_id").alias("source_id"),
        "first_name",
        "middle_name",
        "last_name",
        "gender",
        "date_of_birth",
        "phone_number",
        "email_address",
    )


def generate_synthetic_customers(
    staged_people: DataFrame, limit: int | None = None
) -> DataFrame:
    """Derive a synthetic customer per `stage_people` row by altering name, birth date and email."""
    return first_rows(staged_people, "source_id", limit).withColumns(
        {
            "first_name": F.col("last_name"),
            "last_name": F.col("first_name"),
            "date_of_birth": add_years("date_of_birth", 1),
            "email_address": concat_values(F.lit(1), "email_address"),
        }
    )


def addresses(
    streets: DataFrame,
    states: DataFrame,
    countries: DataFrame,
    limit: int | None = None,
) -> DataFrame:
    """Join source addresses to their state and country, assigning the n-th to customer n."""
    locations = states.join(countries, F.col("n_regionkey") == F.col("r_regionkey"))
    full_addresses = streets.join(
        locations, F.col("c_nationkey") == F.col("n_nationkey")
    ).select(
        F.col("c_custkey").alias("source_id"),
        F.col("c_name").alias("street_address"),
        F.col("c_mktsegment").alias("city"),
        F.col("n_name").alias("state_name"),
        F.col("r_name").alias("country_name"),
    )
    return number_rows(
        first_rows(full_addresses, "source_id", limit), ["source_id"], "customer_id"
    ).rows


def build_product_catalogue(
    parts: DataFrame, sales_lines: DataFrame, limit: int | None = None
) -> DataFrame:
    """Build products by joining part names to distinct (part, sale price) pairs by row position."""
    names = first_rows(parts, "p_partkey", limit).withColumnRenamed(
        "p_name", "product_name"
    )
    priced_lines = sales_lines.withColumn("unit_price", amount("l_extendedprice"))
    prices = priced_lines.groupBy(*_PRICE_ORDER).agg(
        F.count("l_partkey").alias("line_count")
    )
    name_price_pairs = join_by_position(
        names, prices, ["p_partkey"], _PRICE_ORDER, "pair_number"
    )
    opening_stock = F.col("pair_number") + (FIRST_OPENING_STOCK - 1)
    return name_price_pairs.drop("p_partkey", "l_partkey").withColumn(
        "quantity", opening_stock
    )


def generate_starter_orders(
    customers: DataFrame,
    as_of: datetime | None = None,
    buyer_id_range: IdRange | None = None,
) -> DataFrame:
    """Generate one order per customer, with sequential product IDs.

    Each order is placed one week before `as_of` and due two weeks after `as_of`.
    """
    customer_ids = customers.select("customer_id")
    if buyer_id_range is not None:
        customer_ids = customer_ids.filter(
            F.col("customer_id").between(*buyer_id_range)
        )
    numbered = number_rows(
        customer_ids, ["customer_id"], "product_id", FIRST_STARTER_PRODUCT
    )
    is_bulk_buyer = F.col("customer_id").between(*BULK_BUYER_ID_RANGE)
    return numbered.rows.withColumns(
        {
            "product_quantity": F.when(is_bulk_buyer, BULK_QUANTITY).otherwise(
                STARTER_QUANTITY
            ),
            "order_date": add_weeks(current_time(as_of), -1),
            "delivery_date": add_weeks(current_time(as_of), 2),
        }
    )


def generate_replenishment_purchases(orders: DataFrame) -> DataFrame:
    """Generate a purchase to replenish the units of each order, linked by `order_id`."""
    return orders.select(
        "order_id", "product_id", F.col("product_quantity").alias("quantity_purchased")
    ).distinct()
