"""Test redelivered records, ID conflicts and reports on a database persisted across jobs.

All personal data in this file is synthetic.
"""

from decimal import Decimal

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.loads.batches import append_orders, append_purchases
from tallyhouse.sources.database import Database
from tests.support import at, as_multiset, dump_database, collect_tuples, write_extract

JOBS = discover_jobs()
SHOP = {
    "contacts": [
        (n, f"Ann{n}", None, "Other", "555", f"{n}@example.com") for n in (70, 80)
    ],
    "customer_profiles": [(n // 10, n, "F", at("1990-01-01"), None) for n in (70, 80)],
    "products": [(2, "Lamp", Decimal(3), 100)],
}


def order(order_id, quantity, customer=7, product=2, day="01-20"):
    return order_id, customer, product, quantity, "Card", at(day), None


def stored(spark, target, table, *columns):
    return sorted(collect_tuples(Database(spark, target).read(table).select(*columns)))


@pytest.mark.parametrize("stream_first", [False, True])
def test_batch_and_stream_process_each_order_exactly_once(
    spark, extract, target, stream_first
):
    job_names = sorted(["intake_orders", "stream_order_intake"], reverse=stream_first)
    for name, orders in zip(job_names, ([order(1, 10)], [order(1, 10), order(2, 5)])):
        result = JOBS[name](spark, extract(**SHOP, shop_orders=orders), target)
    assert result.count() == 2
    assert stored(spark, target, "shop_orders", "order_id") == [(1,), (2,)]
    assert stored(spark, target, "products", "quantity") == [(85,)]


def test_feed_row_reusing_generated_id_is_rejected_even_if_identical(
    spark, extract, target
):
    first_source = extract(
        **SHOP, shop_orders=[order(1, 3)], purchases=[(100, None, 1, None)]
    )
    JOBS["replenish_from_orders"](spark, first_source, target)
    conflicting_row = (101, 2, 3, at("01-28 10:30"))
    next_source = extract(
        **SHOP, purchases=[(100, None, 1, None), conflicting_row, (102, 2, 500, None)]
    )
    before = dump_database(Database(spark, target))
    with pytest.raises(ConstraintViolation, match="in_target"):
        JOBS["intake_purchases"](spark, next_source, target, strict=True)
    assert dump_database(Database(spark, target)) == before

    for _ in range(2):
        assert (
            JOBS["intake_purchases"](spark, next_source, target).first().quantity == 603
        )
    rejected = stored(
        spark, target, "purchases_quarantine", "transaction_id", "reject_reason"
    )
    assert rejected == [(101, "in_target")]


def test_different_order_with_existing_id_is_rejected(spark, extract, target):
    JOBS["generate_orders"](spark, extract(**SHOP), target)
    JOBS["intake_orders"](spark, extract(**SHOP, shop_orders=[order(5, 1)]), target)
    next_source = extract(**SHOP, shop_orders=[order(100, 40), order(5, 9)])
    assert as_multiset(
        JOBS["intake_orders"](spark, next_source, target)
    ) == as_multiset(
        [
            (5, 2, 1, None, 97),
            (5, 2, 9, "in_target", None),
            (100, 2, 40, "in_target", None),
        ]
    )


def test_shop_reports_match_source_after_load_and_schema_change(spark, extract, target):
    orders = [order(1, 70), order(2, 60, day="01-22")]
    source = extract(**SHOP, shop_orders=orders, purchases=[(1, 2, 20, at("01-21"))])
    for name in (
        "intake_orders",
        "intake_purchases",
        "alter_order_columns",
        "intake_orders",
    ):
        JOBS[name](spark, source, target)

    assert stored(spark, target, "products", "quantity") == [(-10,)]
    assert collect_tuples(JOBS["stock_levels"](spark, target)) == [
        (2, 100, 20, 130, -10)
    ]
    for name in (
        "daily_stock_ledger",
        "reorder_list",
        "stockout_periods",
        "fifo_stock_allocation",
        "fill_orders_from_stock",
        "order_ledger",
        "audit_foreign_keys",
        "audit_type_bounds",
    ):
        actual, expected = (
            JOBS[name](spark, source_dirs) for source_dirs in ([target, source], source)
        )
        assert as_multiset(actual.drop("payment_means")) == as_multiset(
            expected.drop("payment_means")
        ), name


def test_address_batches_are_deduplicated_by_content(spark, tmp_path, target):
    def load_addresses(path, *streets):
        rows = [(7, street, "Town", "State", "Land") for street in streets]
        write_extract(tmp_path, **SHOP, customer_addresses=rows)
        return JOBS["intake_addresses"](spark, path, target).count()

    assert load_addresses(str(tmp_path), "a", "a", "b") == 3
    assert load_addresses(f"{tmp_path}/", "b", "a", "a") == 3
    assert load_addresses(str(tmp_path), "c", "c", "b") == 6


def test_shop_foreign_keys_reference_target_customers(spark, extract, target):
    orders = [
        order(1, 1, customer=1),
        order(2, 1, customer=2, day="2022-06-01"),
        order(3, 1),
    ]
    source = extract(
        **SHOP, shop_orders=orders, customer_addresses=[(2, "a", "b", "c", "d")]
    )
    JOBS["load_shop_database"](spark, source, target, at("2022-01-01"))
    with Database(spark, target).change() as txn:
        txn.append("products", spark.read.parquet(f"{source}/products.parquet"))
    JOBS["intake_addresses"](spark, source, target)
    result = JOBS["intake_orders"](spark, source, target).select(
        "order_id", "reject_reason"
    )
    assert dict(collect_tuples(result)) == {1: None, 2: None, 3: "unknown_customer"}

    assert as_multiset(
        JOBS["delete_customers_cascade"](spark, target, target)
    ) == as_multiset(
        [("customers", 1, 1), ("shop_orders", 1, 1), ("customer_addresses", None, 1)]
    )
    JOBS["renumber_customers_cascade"](spark, target, target)
    assert JOBS["audit_foreign_keys"](spark, [target, source]).isEmpty()


def test_hotel_foreign_keys_reference_target_clients(spark, extract, target):
    source = extract(
        contacts=SHOP["contacts"],
        rooms=[(1, None, "Last-Floor")],
        bookings=[
            (n, 1, client, at("2022-01-01"), None, None)
            for n, client in [(1, 2), (2, 70)]
        ],
        booking_payments=[
            (n, 100, client, Decimal(5), None) for n, client in [(1, 2), (2, 70)]
        ],
    )
    JOBS["register_clients"](spark, source, target)
    for name in ("intake_bookings", "intake_payments"):
        result = JOBS[name](spark, source, target).select("client_id", "reject_reason")
        assert dict(collect_tuples(result)) == {2: None, 70: "unknown_client"}

    JOBS["delete_clients_keep_history"](spark, target, target)
    JOBS["merge_duplicate_clients"](spark, target, target)
    assert stored(spark, target, "clients", "client_id") == [(1,), (3,)]
    assert stored(spark, target, "bookings", "client_id") == [(3,)]
    assert JOBS["audit_foreign_keys"](spark, [target, source]).isEmpty()


@pytest.mark.parametrize("name", ["migrate_hotel_history", "migrate_shop_history"])
def test_migration_leaves_no_orphan_rows(spark, messy, empty, target, name):
    JOBS[name](spark, messy, target)
    orphans = JOBS["audit_foreign_keys"](spark, [target, empty])
    assert orphans.filter("table_name != 'rooms'").isEmpty()


def test_quarantine_replay_with_late_dimensions_matches_on_time_load(
    spark, extract, tmp_path
):
    orders = [
        order(1, 10),
        order(2, 4, customer=9),
        order(3, 1, 9, product=3),
        order(4, 1, 9, 4),
    ]
    late_rows = {
        "customer_profiles": [(9, None, None, None, None)],
        "products": [(3, "Rug", Decimal(1), 6)],
    }
    source = extract(
        **SHOP,
        shop_orders=orders,
        late_customer_profiles=late_rows["customer_profiles"],
        late_products=[*late_rows["products"], (2, "Changed", Decimal(9), 0)],
    )
    result = JOBS["readmit_quarantined_orders"](spark, source, tmp_path / "late")
    assert as_multiset(
        result.select("order_id", "reject_reason", "stock_left")
    ) == as_multiset([(2, None, 86), (3, None, 5), (4, "unknown_product", None)])

    full_source = extract(
        **{name: SHOP[name] + late_rows[name] for name in late_rows}, shop_orders=orders
    )
    JOBS["intake_orders"](spark, full_source, tmp_path / "early")
    expected, actual = (
        dump_database(Database(spark, tmp_path / name)) for name in ("early", "late")
    )
    assert expected == {name: actual[name] for name in expected}


def test_append_orders_applies_defaults_and_continues_id_sequence(spark, target):
    database = Database(spark, target)
    append_orders(
        database, spark.sql("SELECT 9 AS source_id, 4 AS product_quantity"), at("01-02")
    )
    positional_df = spark.sql("VALUES (3, 2, 7, 2, 1, NULL, NULL, NULL)")
    orders = append_orders(database, positional_df, at("01-03"), by_position=True)
    assert as_multiset(
        orders.select("source_id", "order_id", "payment_means", "order_date")
    ) == as_multiset([(9, 100, "Transfer", at("01-02")), (3, 101, None, None)])


def test_append_purchases_preserves_ids_and_rejects_conflicts(spark, target):
    def append_batch(*ids):
        batch_df = spark.createDataFrame([(n,) for n in ids], "transaction_id bigint")
        return append_purchases(Database(spark, target), batch_df)

    append_batch(5)
    outcomes = [
        (5, 1, "in_target"),
        (7, 1, "inserted"),
        (9, 2, "repeated"),
        (None, 1, "missing"),
    ]
    assert as_multiset(append_batch(5, 7, 9, 9, None)) == as_multiset(
        [(*outcome, 8) for outcome in outcomes]
    )
