"""Hotel and shop table definitions: schemas, constraints, defaults and identity columns.

Rules are evaluated in the order listed, and a rejected row is tagged with the reason for its first
violation. Loads, audits, deletes and streams all use these definitions.
"""

from decimal import Decimal

from tallyhouse.operators.constraints import (
    ReferentialAction,
    Before,
    ForeignKey,
    InRange,
    MaxLength,
    OneOf,
    Positive,
    max_length_rules,
    required,
)
from tallyhouse.operators.loading import IdentityColumn, Table
from tallyhouse.sources.schemas import ID, SCHEMAS, TEXT, TIME

# Allowed values for categorical columns.
ROOM_TYPES = ("Single", "Double", "Mega", "Enterprise")
FLOORS = ("First-Floor", "Last-Floor")
INITIATORS = ("Clients", "Management")
GENDERS = ("M", "F")

# Value ranges of the narrow SQL types used by the front-office databases.
TINYINT = (0, 255)
SMALLINT = (-32768, 32767)
SMALLMONEY = (Decimal("-214748.3648"), Decimal("214748.3647"))

CONTACTS = Table(
    "contacts",
    SCHEMAS["contacts"],
    rules=required("first_name", "last_name", "phone_number"),
    identity=IdentityColumn("contact_id"),
)

CLIENTS = Table(
    "clients",
    {
        "contact_id": ID,
        "client_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "phone_number": TEXT,
        "email_address": TEXT,
    },
    rules=[
        *CONTACTS.rules,
        *max_length_rules(
            first_name=20, last_name=20, phone_number=15, email_address=50
        ),
    ],
    identity=IdentityColumn("client_id"),
)

ROOM_STRUCTURES = Table(
    "room_structures",
    SCHEMAS["room_structures"],
    rules=[
        *required("room_type", "day_price", "room_length", "room_breadth", "bed_type"),
        *required("number_of_occupants", "number_of_beds", "number_of_fans"),
        *max_length_rules(room_type=20, bed_type=20),
        *[
            InRange(name, *TINYINT)
            for name, dtype in SCHEMAS["room_structures"].items()
            if dtype == "int"
        ],
        OneOf("room_type", ROOM_TYPES),
        Positive("day_price"),
    ],
    identity=IdentityColumn("structure_id"),
)

ROOMS = Table(
    "rooms",
    SCHEMAS["rooms"],
    rules=[
        *required("structure_id", "floor_location"),
        OneOf("floor_location", FLOORS),
        ForeignKey(
            "structure_id", "room_structures", "structure_id", "unknown_structure"
        ),
    ],
    identity=IdentityColumn("room_id"),
)

BOOKINGS = Table(
    "bookings",
    SCHEMAS["bookings"],
    rules=[
        *required("room_id", "client_id"),
        ForeignKey("room_id", "rooms", "room_id", "unknown_room"),
        ForeignKey(
            "client_id",
            "contacts",
            "contact_id",
            "unknown_client",
            ReferentialAction.SET_DEFAULT,
        ),
        Before("entry_date", "exit_date"),
    ],
    identity=IdentityColumn("booking_id", seed=100, step=3),
    defaults={"booking_placement_date": "run_time"},
)

_BOOKING_FOREIGN_KEY = ForeignKey(
    "booking_id",
    "bookings",
    "booking_id",
    "unknown_booking",
    on_update=ReferentialAction.RESTRICT,
)

BOOKING_UPDATES = Table(
    "booking_updates",
    SCHEMAS["booking_updates"],
    rules=[_BOOKING_FOREIGN_KEY, *BOOKINGS.rules],
)

PAYMENTS = Table(
    "booking_payments",
    SCHEMAS["booking_payments"],
    rules=[
        *required("booking_id"),
        _BOOKING_FOREIGN_KEY,
        ForeignKey(
            "client_id",
            "contacts",
            "contact_id",
            "unknown_client",
            ReferentialAction.SET_NULL,
        ),
        Positive("amount_paid"),
    ],
    identity=IdentityColumn("confirmation_id", seed=100),
    defaults={"date_of_payment": "run_time"},
)

CANCELLATIONS = Table(
    "cancelled_bookings",
    SCHEMAS["cancelled_bookings"],
    rules=[
        *max_length_rules(initiator=15, reason=20),
        OneOf("initiator", INITIATORS),
        _BOOKING_FOREIGN_KEY,
    ],
    defaults={"reason": "'Unpaid'", "cancel_date": "run_time"},
)

CUSTOMERS = Table(
    "customers",
    {
        "origin": TEXT,
        "source_id": ID,
        "customer_id": ID,
        "first_name": TEXT,
        "middle_name": TEXT,
        "last_name": TEXT,
        "gender": TEXT,
        "date_of_birth": TIME,
        "phone_number": TEXT,
        "email_address": TEXT,
        "sign_up_date": TIME,
    },
    rules=[
        *required("first_name", "last_name", "gender", "date_of_birth"),
        *required("phone_number", "email_address"),
        *max_length_rules(first_name=20, middle_name=20, last_name=20),
        *max_length_rules(phone_number=30, email_address=40),
        OneOf("gender", GENDERS, "gender"),
    ],
    identity=IdentityColumn("customer_id"),
    defaults={"sign_up_date": "run_time"},
)

ADDRESSES = Table(
    "customer_addresses",
    SCHEMAS["customer_addresses"],
    rules=[
        *required("street_address", "city", "state_name", "country_name"),
        *max_length_rules(street_address=50, city=30, state_name=40, country_name=50),
        ForeignKey(
            "customer_id",
            "customer_profiles",
            "customer_id",
            "unknown_customer",
            ReferentialAction.SET_NULL,
        ),
    ],
)

PRODUCTS = Table(
    "products",
    SCHEMAS["products"],
    rules=[
        *required("product_name", "unit_price", "quantity"),
        MaxLength("product_name", 50),
    ],
    identity=IdentityColumn("product_id"),
)

ORDERS = Table(
    "shop_orders",
    SCHEMAS["shop_orders"],
    rules=[
        *required("customer_id", "product_id", "product_quantity"),
        InRange("product_quantity", *SMALLINT),
        MaxLength("payment_means", 20, "out_of_bounds"),
        ForeignKey(
            "customer_id",
            "customer_profiles",
            "customer_id",
            "unknown_customer",
            ReferentialAction.CASCADE,
        ),
        ForeignKey("product_id", "products", "product_id", "unknown_product"),
        Before("order_date", "delivery_date"),
    ],
    identity=IdentityColumn("order_id", seed=100),
    defaults={"payment_means": "'Transfer'", "order_date": "run_time"},
)

PURCHASES = Table(
    "purchases",
    SCHEMAS["purchases"],
    rules=[
        *required("quantity_purchased"),
        InRange("quantity_purchased", *SMALLINT),
        ForeignKey(
            "product_id",
            "products",
            "product_id",
            "unknown_product",
            ReferentialAction.SET_DEFAULT,
        ),
    ],
    identity=IdentityColumn("transaction_id", seed=100),
    defaults={"purchase_date": "run_time"},
)

# Listed in dependency order: parent tables before child tables.
HOTEL = (CONTACTS, ROOM_STRUCTURES, ROOMS, BOOKINGS, PAYMENTS, CANCELLATIONS)
SHOP = (CUSTOMERS, ADDRESSES, PRODUCTS, ORDERS, PURCHASES)
