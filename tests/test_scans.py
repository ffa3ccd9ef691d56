"""Test predicate pushdown and column pruning in Parquet scans."""

import re

from tallyhouse.plans.hotel.accounts import due_unpaid_bookings
from tallyhouse.plans.shop.inventory import stock_levels
from tallyhouse.plans.shop.sales import top_products_per_month
from tests.support import get_physical_plan


def get_table_scans(df, table):
    """Return the columns read and the pushed filters for each scan of a table."""
    nodes = [
        node
        for node in get_physical_plan(df).split("\n\n")
        if f"/{table}.parquet" in node
    ]
    return [
        (
            set(re.findall(r"(\w+):\w", node.split("ReadSchema: ")[1])),
            re.search(r"PushedFilters: \[(.*)\]", node)[1],
        )
        for node in nodes
    ]


def test_stock_levels_scans_orders_once_with_column_pruning(spark, sample):
    ((columns, _),) = get_table_scans(stock_levels(spark, sample), "shop_orders")
    assert columns == {"order_id", "product_id", "product_quantity"}


def test_sales_filters_are_pushed_down_through_deduplication(spark, sample):
    ((columns, pushed_filters),) = get_table_scans(
        top_products_per_month(spark, sample), "shop_orders"
    )
    assert columns == {"order_id", "product_id", "product_quantity", "order_date"}
    assert "GreaterThan(product_quantity,0)" in pushed_filters


def test_due_bookings_pushes_down_date_filter_and_prunes_payment_columns(spark, sample):
    due_bookings = due_unpaid_bookings(spark, sample)
    assert (
        "LessThan(entry_date,2024-01-29"
        in get_table_scans(due_bookings, "bookings")[0][1]
    )
    assert get_table_scans(due_bookings, "booking_payments")[0][0] == {"booking_id"}
