"""Declared schemas of the source tables, as mappings from column name to Spark type.

The first column of a table is its key, which is unique in stored tables. Feeds have at-least-once
delivery, so a key can repeat, but only in an exact duplicate of its row.
`customer_addresses` has no key. There are no other guarantees about the data.
"""

from collections.abc import Mapping

from tallyhouse.functions.money import AMOUNT_TYPE

Columns = Mapping[str, str]

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"

FEEDS = ("booking_payments", "booking_updates", "shop_orders", "purchases")

_PROFILE_COLUMNS = {
    "customer_id": ID,
    "contact_id": ID,
    "gender": TEXT,
    "date_of_birth": TIME,
    "sign_up_date": TIME,
}
_PRODUCT_COLUMNS = {
    "product_id": ID,
    "product_name": TEXT,
    "unit_price": AMOUNT_TYPE,
    "quantity": "bigint",
}

SCHEMAS: Mapping[str, Columns] = {
    "contacts": {
        "contact_id": ID,
        "first_name": TEXT,
        "middle_name": TEXT,
        "last_name": TEXT,
        "phone_number": TEXT,
        "email_address": TEXT,
    },
    "customer_profiles": _PROFILE_COLUMNS,
    "customer_addresses": {
        "customer_id": ID,
        "street_address": TEXT,
        "city": TEXT,
        "state_name": TEXT,
        "country_name": TEXT,
    },
    "room_structures": {
        "structure_id": ID,
        "room_type": TEXT,
        "day_price": AMOUNT_TYPE,
        "room_length": "int",
        "room_breadth": "int",
        "number_of_occupants": "int",
        "number_of_beds": "int",
        "bed_type": TEXT,
        "number_of_fans": "int",
        "number_of_televisions": "int",
        "number_of_ac": "int",
        "number_of_chairs": "int",
        "number_of_tables": "int",
    },
    "rooms": {"room_id": ID, "structure_id": ID, "floor_location": TEXT},
    "bookings": {
        "booking_id": ID,
        "room_id": ID,
        "client_id": ID,
        "booking_placement_date": TIME,
        "entry_date": TIME,
        "exit_date": TIME,
    },
    "booking_updates": {
        "update_id": ID,
        "booking_id": ID,
        "room_id": ID,
        "client_id": ID,
        "entry_date": TIME,
        "exit_date": TIME,
        "updated_at": TIME,
    },
    "booking_payments": {
        "confirmation_id": ID,
        "booking_id": ID,
        "client_id": ID,
        "amount_paid": AMOUNT_TYPE,
        "date_of_payment": TIME,
    },
    "cancelled_bookings": {
        "booking_id": ID,
        "initiator": TEXT,
        "reason": TEXT,
        "cancel_date": TIME,
    },
    "products": _PRODUCT_COLUMNS,
    "shop_orders": {
        "order_id": ID,
        "customer_id": ID,
        "product_id": ID,
        "product_quantity": "int",
        "payment_means": TEXT,
        "order_date": TIME,
        "delivery_date": TIME,
    },
    "purchases": {
        "transaction_id": ID,
        "product_id": ID,
        "quantity_purchased": "int",
        "purchase_date": TIME,
    },
    # Late-arriving data, with some of the ids that are missing from the initial delivery.
    "late_customer_profiles": _PROFILE_COLUMNS,
    "late_products": _PRODUCT_COLUMNS,
    # The external sales database that seeds a new shop; only the columns that the loads read.
    "customer": {
        "c_custkey": ID,
        "c_name": TEXT,
        "c_nationkey": "int",
        "c_mktsegment": TEXT,
    },
    "nation": {"n_nationkey": "int", "n_name": TEXT, "n_regionkey": "int"},
    "region": {"r_regionkey": "int", "r_name": TEXT},
    "part": {"p_partkey": ID, "p_name": TEXT},
    "lineitem": {"l_orderkey": ID, "l_partkey": ID, "l_extendedprice": "double"},
}


def get_key_column(table: str) -> str:
    """Return the name of a source table's key column."""
    return next(iter(SCHEMAS[table]))


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
