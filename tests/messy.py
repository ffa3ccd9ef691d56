"""A small, dirty extract that violates every assumption the source tables do not guarantee.

It contains nulls, ties, duplicates, orphaned foreign keys and boundary values. Keys are skewed: one
room, client, booking, customer and product each account for about a third of the referencing rows.
All names, phone numbers, emails and addresses are synthetic.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse.plans import EXTRACT_TIME

_TICK = timedelta(microseconds=1)
_EDGE_DAYS = [
    *[datetime(2023, month, 1) for month in (1, 6, 7, 10, 11)],
    *[datetime(2024, 1, day) for day in (1, 27, 28, 29, 31)],
    datetime(2022, 12, 31),
    datetime(2023, 1, 28),
    datetime(2023, 3, 12),
    datetime(2023, 10, 30),
    datetime(2023, 12, 25),
    datetime(2023, 12, 29),
    datetime(2023, 12, 31),
    datetime(2024, 2, 25),
    datetime(2024, 2, 29),
]
_EDGE_HOURS = [0, 2.5, 10.5, 11, 14, 23]
_NAMES = ["Ada", "ada ", " ADA", "Adá", "Bo", "Cy", "Иво", "😀" * 20, "x" * 20 + "  "]
_BAD_NAMES = [None, "", " ", "x" * 21, " " + "x" * 20]


class _RandomDataGenerator(random.Random):
    def mostly(self, typical, edge_cases, probability=0.08):
        return self.choice(edge_cases) if self.random() < probability else typical

    def id_of(self, parent_rows, nullable=True):
        """Return a foreign key: the first parent's a third of the time, rarely null or orphaned."""
        parent_id = parent_rows[
            0 if self.random() < 1 / 3 else self.randrange(len(parent_rows) * 9 // 10)
        ][0]
        return self.mostly(parent_id, [0, -7, 10**12] + [None] * 3 * nullable)

    def time(self, nullable=True):
        random_day = datetime(2022, 11, 1) + timedelta(days=self.randrange(490))
        day = self.mostly(random_day, _EDGE_DAYS, 0.4)
        timestamp = (
            day
            + timedelta(hours=self.choice(_EDGE_HOURS))
            + _TICK * self.mostly(0, [-1, 1])
        )
        return self.mostly(timestamp, [EXTRACT_TIME] + [None] * 3 * nullable)

    def period(self):
        start = self.time()
        hours = self.mostly(self.choice([3, 21, 24, 45, 69, 240]), [0, -30, 2000], 0.12)
        end = start and start + timedelta(hours=hours)
        return start, self.mostly(end, [None, EXTRACT_TIME, self.time()], 0.12)

    def money(self):
        typical = self.choice(["19.99", "50", "80.5", "100", "0.0005", "33.3335"])
        return Decimal(
            self.mostly(typical, ["0", "-12.3455", "214748.3647", "214748.3648"], 0.15)
        )

    def quantity(self, max_typical):
        edge_cases = [None, 0, -3, -32768, -32769, 32767, 32768]
        return self.mostly(self.randint(1, max_typical), edge_cases, 0.05)

    def text(self, typical_values, max_length):
        edge_cases = [
            None,
            "",
            "  ",
            "y" * max_length + " ",
            "é" * (max_length + 1),
            "a\n",
        ]
        return self.mostly(self.choice(typical_values), edge_cases)

    def ids(self, count, first=1, step=1):
        return self.sample(
            range(first, first + (count + count // 8) * step, step), count
        )

    def delivered(self, rows):
        """Simulate an unordered feed with some rows duplicated and one repeated many times."""
        feed = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)
        self.shuffle(feed)
        return feed


def generate_messy_tables(seed):
    """Generate rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = _generate_people_tables(rng)
    return (
        tables
        | _generate_hotel_tables(rng, tables)
        | _generate_shop_tables(rng, tables)
        | _generate_external_tables(rng)
    )


def _generate_people_tables(rng):
    def generate_name():
        return rng.mostly(rng.choice(_NAMES), _BAD_NAMES)

    def generate_phone():
        number = rng.randrange(400)
        typical = rng.choice([f"555-{number:04d}", f"(555) {number:04d}"])
        return rng.mostly(
            typical, [None, "000", "n/a", "1" * 15, "2" * 16, "3" * 31], 0.15
        )

    def generate_email():
        typical = rng.mostly(
            f"p{rng.randrange(250)}@example.test", ["desk@example.test"], 0.3
        )
        edge_cases = [
            None,
            "",
            f" {typical.upper()} ",
            "e" * 40,
            "e" * 41,
            "e" * 51,
            "5550001",
        ]
        return rng.mostly(typical, edge_cases, 0.2)

    def generate_birth_date():
        typical = datetime(
            rng.choice([1903, 1904, 1964, 1965, 1979, 1980, 1994, 1995]), 12, 31
        )
        return rng.mostly(
            typical, [None, datetime(2000, 2, 29, 10), datetime(2061, 1, 1)], 0.15
        )

    contacts = [
        (
            n,
            generate_name(),
            generate_name(),
            generate_name(),
            generate_phone(),
            generate_email(),
        )
        for n in rng.ids(160)
    ]
    genders = ["M", "F"] * 6 + ["m", "f ", " F", "X", "", None]
    profiles = [
        (n, rng.id_of(contacts), rng.choice(genders), generate_birth_date(), rng.time())
        for n in rng.ids(140)
    ]
    addresses = [
        (
            rng.id_of(profiles),
            rng.text(["1 Elm Row"], 50),
            rng.text(["Ville"], 30),
            rng.text(["North", " north", "Éast", "Zed"], 40),
            rng.text(["Aland", "ALAND ", "Borea", "unknown"], 50),
        )
        for _ in range(150)
    ]
    return {
        "contacts": contacts,
        "customer_profiles": profiles,
        "customer_addresses": rng.delivered(addresses),
    }


def _generate_hotel_tables(rng, tables):
    contacts = tables["contacts"]
    room_types = [
        "Single",
        "Double",
        "Mega",
        "Enterprise",
        "MEGA ",
        "double",
        " Mega",
        "Suite",
    ]
    structures = [
        (
            n,
            room_type,
            rng.money(),
            rng.mostly(6, [255, 256, -1], 0.4),
            4,
            2,
            1,
            "Twin",
            1,
        )
        + tuple(rng.mostly(1, [None, 300], 0.2) for _ in range(4))
        for n, room_type in enumerate(room_types * 2, start=1)
    ]
    floors = ["First-Floor", "Last-Floor"] * 4 + ["last-floor ", "Attic", ""]
    rooms = [(n, rng.id_of(structures, False), rng.choice(floors)) for n in rng.ids(30)]
    bookings = [
        (
            n,
            rng.id_of(rooms, False),
            rng.id_of(contacts, False),
            rng.time(),
            *rng.period(),
        )
        for n in rng.ids(600, 100, 3)
    ]
    booking_states = [
        (rng.id_of(rooms), rng.id_of(contacts), *rng.period()) for _ in range(40)
    ]
    booking_states += [
        (bookings[0][1], bookings[0][2], *bookings[0][4:]),
        (None,) * 4,
    ] * 8
    updates = [
        (n, rng.id_of(bookings, False), *rng.choice(booking_states), rng.time(False))
        for n in rng.ids(400)
    ]
    payments = []
    for n in rng.ids(700, 100):
        paid_at = rng.time()
        paid_at = paid_at and paid_at + timedelta(minutes=rng.choice([0, 0, 10, 21]))
        amount = rng.mostly(rng.money(), [None])
        payments.append((n, rng.id_of(bookings), rng.id_of(contacts), amount, paid_at))
    cancelled_ids = [
        row[0] for row in bookings if rng.random() < (0.1 if row[4] else 0.7)
    ] + [1, 2]
    initiators = ["Clients", "Management", "clients "]
    cancellations = [
        (n, rng.text(initiators, 15), rng.text(["Ill"], 20), rng.time())
        for n in cancelled_ids
    ]
    return {
        "room_structures": structures,
        "rooms": rooms,
        "bookings": bookings,
        "booking_updates": rng.delivered(updates),
        "booking_payments": rng.delivered(payments),
        "cancelled_bookings": cancellations,
    }


def _generate_shop_tables(rng, tables):
    names = ["Lamp", "lamp", "Écrin", "Zither", "😀", "￮", "", "n" * 50 + " ", "n" * 51]
    products = [
        (n, rng.choice(names), rng.money(), rng.choice([-40, 0, 3, 20, 90, 32768]))
        for n in rng.ids(60)
    ]
    checkouts = [
        (rng.id_of(tables["customer_profiles"]), *rng.period()) for _ in range(300)
    ]
    orders = []
    for n in rng.ids(1200, 100):
        customer_id, order_time, delivery_time = rng.choice(checkouts)
        product_id = rng.id_of(products[: rng.choice([5, 50])])
        payment_method = rng.text(["Card", " CARD ", "Transfer"], 20)
        orders.append(
            (
                n,
                customer_id,
                product_id,
                rng.quantity(6),
                payment_method,
                order_time,
                delivery_time,
            )
        )
    purchases = []
    for n in rng.ids(400, 100):
        units = rng.mostly(rng.randint(1, 20), [rng.quantity(1)], 0.3)
        purchases.append((n, rng.id_of(products), units, rng.time()))
    return {
        "products": products,
        "shop_orders": rng.delivered(orders),
        "purchases": rng.delivered(purchases),
    }


def _generate_external_tables(rng):
    prices = [1.00005, 2.5, -2.00005, 19.99, 1e15, float("nan"), float("inf"), None]
    customers = []
    for n in rng.ids(260, 0):
        nation_key = rng.mostly(n % 2, [None, 2, 7])
        customers.append(
            (n, rng.text(["2 Oak Way"], 50), nation_key, rng.text(["Ville"], 30))
        )
    return {
        "region": [(0, "Aland"), (1, "Borea")],
        "nation": [(0, "North", 0), (1, "South", 1), (2, "Nowhere", 9)],
        "customer": customers,
        "part": [(n, rng.text(["bolt", "nut"], 50)) for n in rng.ids(150, 0)],
        "lineitem": [
            (n, rng.mostly(rng.randrange(50), [None]), rng.choice(prices))
            for n in range(400)
        ],
    }
