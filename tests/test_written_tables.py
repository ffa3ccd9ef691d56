"""Test the tables that maintenance jobs write, rather than the reports they return."""

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.sources.database import Database
from tests.support import as_multiset, sql

UNORDERED_PRODUCTS_SQL = (
    "SELECT product_id FROM products ANTI JOIN shop_orders USING (product_id)"
)
RENUMBERED_PRODUCTS_SQL = """
    (SELECT product_id, row_number() OVER (ORDER BY product_name, product_id) AS n FROM products)
"""
CONTACT_MERGE_MAP_SQL = """(
    SELECT contact_id AS old_id, min(contact_id) OVER (PARTITION BY person) AS new_id
    FROM (
        SELECT *, [lower(trim(x, ' ')) FOR x IN [first_name, last_name, email_address]] AS person
        FROM contacts
    )
    WHERE person[1] <> '' AND person[2] <> '' AND person[3] <> ''
)"""

EXPECTED = {
    "delete_products_restricted": {
        "products": "FROM products SEMI JOIN shop_orders USING (product_id)",
        "purchases": f"""
            SELECT DISTINCT * REPLACE (
                if(product_id IN ({UNORDERED_PRODUCTS_SQL}), NULL, product_id) AS product_id
            )
            FROM purchases
        """,
    },
    "purge_bookings_restricted": {
        "bookings": """
            FROM bookings EXCEPT
            FROM bookings
            ANTI JOIN booking_payments USING (booking_id)
            ANTI JOIN cancelled_bookings USING (booking_id)
            WHERE booking_placement_date < '2023-07-01'
        """,
    },
    "renumber_products_cascade": {table: f"""
            SELECT DISTINCT {table}.* REPLACE (n AS product_id)
            FROM {table} LEFT JOIN {RENUMBERED_PRODUCTS_SQL} USING (product_id)
        """ for table in ("products", "shop_orders", "purchases")},
    "merge_duplicate_clients": {
        "contacts": f"""
            FROM contacts ANTI JOIN {CONTACT_MERGE_MAP_SQL} ON contact_id = old_id AND new_id < old_id
        """,
        "bookings": f"""
            SELECT bookings.* REPLACE (coalesce(new_id, client_id) AS client_id)
            FROM bookings LEFT JOIN {CONTACT_MERGE_MAP_SQL} ON client_id = old_id
        """,
    },
    "reprice_rooms": {
        "room_structures": """
            SELECT * REPLACE (
                if(
                    lower(rtrim(room_type, ' ')) IN ('mega', 'enterprise'),
                    round(day_price * 1.1, 4), day_price
                ) AS day_price
            )
            FROM room_structures
        """,
    },
}


@pytest.mark.parametrize("name", EXPECTED)
def test_published_tables_match_reference_sql(spark, messy, target, name):
    discover_jobs()[name](spark, messy, target)
    database = Database(spark, target)
    for table, reference_sql in EXPECTED[name].items():
        assert as_multiset(database.read(table)) == as_multiset(
            sql(messy, reference_sql)
        ), table
        assert as_multiset(database.read(table)) != as_multiset(
            sql(messy, f"SELECT DISTINCT * FROM {table}")
        )
