"""Test crash recovery, idempotency and incremental loading for jobs that write tables."""

import inspect
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.jobs import discover_jobs
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.sources.database import Database
from tests.messy import generate_messy_tables
from tests.support import at, as_multiset, dump_database, collect_tuples, run_cases

JOBS = discover_jobs()


def jobs_with_parameter(parameter):
    return [
        name
        for name, job in JOBS.items()
        if parameter in inspect.signature(job).parameters
    ]


@pytest.fixture(scope="module")
def repeated_runs(request, spark, messy, tmp_path_factory):
    target_root = tmp_path_factory.mktemp("targets")

    def run_twice(name):
        target = str(target_root / name)
        return [
            (
                as_multiset(JOBS[name](spark, messy, target)),
                dump_database(Database(spark, target)),
            )
            for _ in range(2)
        ]

    return run_cases(request, run_twice)


@pytest.mark.parametrize(
    "name", [n for n in jobs_with_parameter("target_dir") if "stream" not in n]
)
def test_batch_job_is_idempotent(repeated_runs, name):
    first, second = repeated_runs[(name,)].result()
    assert second == first


@pytest.mark.parametrize("name", jobs_with_parameter("strict"))
def test_strict_load_writes_nothing_on_constraint_violation(spark, messy, target, name):
    with pytest.raises(ConstraintViolation):
        JOBS[name](spark, messy, target, strict=True)
    assert not Path(target).exists()


def test_strict_load_accepts_valid_feed(spark, extract):
    source = extract(
        products=[(1, "Lamp", Decimal(2), 5)],
        purchases=[(7, 1, 3, None), (8, None, 9, None)] * 2,
    )
    assert JOBS["intake_purchases"](spark, source, strict=True).first().quantity == 8


@pytest.mark.parametrize(
    "name",
    [
        "intake_orders",
        "generate_orders",
        "delete_customers_cascade",
        "log_cancellations",
    ],
)
def test_crashed_job_commits_no_tables(spark, messy, target, crash, name):
    crash(1)
    with pytest.raises(OSError, match="simulated"):
        JOBS[name](spark, messy, target)
    assert Database(spark, target).tables == {}
    assert as_multiset(JOBS[name](spark, messy, target)) == as_multiset(
        JOBS[name](spark, messy)
    )


@pytest.mark.parametrize("name", ["load_hotel_database", "load_shop_database"])
def test_multi_step_load_resumes_after_crash(spark, messy, tmp_path, crash, name):
    baseline_dir = str(tmp_path / "straight")
    resumed_dir = str(tmp_path / "stopped")
    JOBS[name](spark, messy, baseline_dir)
    for commit_number, published in [(2, False), (5, True)]:
        crash(commit_number, published)
        with pytest.raises(OSError, match="simulated"):
            JOBS[name](spark, messy, resumed_dir)
    JOBS[name](spark, messy, resumed_dir)
    assert dump_database(Database(spark, resumed_dir)) == dump_database(
        Database(spark, baseline_dir)
    )


def test_initial_shop_load_ends_at_opening_stock(spark, messy, target):
    JOBS["load_shop_database"](spark, messy, target)
    database = Database(spark, target)
    assert not database.read("shop_orders").isEmpty()
    assert database.read("products").filter("quantity != pair_number + 99").isEmpty()


def test_hotel_load_leaves_no_orphan_rows(spark, messy, empty, target):
    JOBS["load_hotel_database"](spark, messy, target)
    assert not Database(spark, target).read("booking_payments").isEmpty()
    assert JOBS["audit_foreign_keys"](spark, [target, empty]).isEmpty()


@pytest.mark.parametrize("published", [False, True])
def test_cancellation_sweep_retries_automatically(
    spark, messy, target, crash, published
):
    expected = as_multiset(JOBS["daily_cancellation_sweep"](spark, messy))
    crash(1, published)
    assert (
        as_multiset(
            JOBS["daily_cancellation_sweep"](spark, messy, target, retry_seconds=0)
        )
        == expected
    )


def test_cancellation_sweep_cancels_nothing_on_its_own_output(spark, messy, target):
    JOBS["daily_cancellation_sweep"](spark, messy, target)
    before = dump_database(Database(spark, target))
    JOBS["daily_cancellation_sweep"](spark, [target, messy], target, at("01-28 23:00"))

    assert before["last_swept"]
    assert dump_database(Database(spark, target)) == before | {
        "last_swept": as_multiset([])
    }


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (
            "delete_customers_cascade",
            ["customer_profiles", "shop_orders", "customer_addresses"],
        ),
        ("merge_duplicate_clients", ["contacts", "bookings", "booking_payments"]),
        ("apply_booking_updates", ["bookings"]),
    ],
)
def test_maintenance_job_is_noop_on_its_own_output(spark, messy, target, name, tables):
    JOBS[name](spark, messy, target)
    before = Database(spark, target)
    JOBS[name](spark, [target, messy], target)
    after = Database(spark, target)
    assert all(
        as_multiset(after.read(table)) == as_multiset(before.read(table))
        for table in tables
    )


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("intake_orders", "shop_orders"),
        ("intake_purchases", "purchases"),
        ("intake_payments", "booking_payments"),
        ("apply_booking_updates", "booking_updates"),
        ("log_cancellations", "booking_updates"),
    ],
)
def test_overlapping_incremental_loads_match_full_load(
    spark, messy, extract, target, name, feed
):
    tables = generate_messy_tables(seed=1)
    third = len(tables[feed]) // 3
    JOBS[name](spark, extract(**tables | {feed: tables[feed][: 2 * third]}), target)
    result = JOBS[name](spark, extract(**tables | {feed: tables[feed][third:]}), target)
    assert as_multiset(result) == as_multiset(JOBS[name](spark, messy))


def test_booking_ids_increment_by_three_across_batches(spark, extract, target):
    def make_batch(*ids):
        return extract(
            rooms=[(1, 1, "Last-Floor")],
            contacts=[(1, None, None, None, None, None)],
            bookings=[(n, 1, 1, None, None, None) for n in ids],
        )

    JOBS["intake_bookings"](spark, make_batch(50, 10, 30), target)
    result = JOBS["intake_bookings"](spark, make_batch(30, 20), target)
    id_mapping = dict(collect_tuples(result.select("source_id", "booking_id")))
    assert id_mapping == {10: 100, 30: 103, 50: 106, 20: 109}


def test_cancellation_is_quarantined_until_booking_arrives(spark, extract, target):
    updates = [(1, 100, 1, 1, None, None, at("01-01"))]
    assert JOBS["log_cancellations"](
        spark, extract(booking_updates=updates), target
    ).isEmpty()
    assert Database(spark, target).read("cancelled_bookings_quarantine").count() == 1

    next_source = extract(
        booking_updates=updates, bookings=[(100, 1, 1, None, None, None)]
    )
    assert JOBS["log_cancellations"](spark, next_source, target).count() == 1


def test_snapshot_ignores_price_changes_and_computed_status_uses_run_time(
    spark, extract, target
):
    def make_source(price):
        return extract(
            products=[(1, "Lamp", Decimal(price), 0)],
            shop_orders=[(1, 1, 1, 2, "Card", at("01-20"), at("02-01"))],
        )

    statuses = []
    for source, run_time in [
        (make_source(10), at("01-28")),
        (make_source(99), at("03-01")),
    ]:
        snapshot_row = JOBS["snapshot_orders"](spark, source, target, run_time).first()
        statuses.append(
            JOBS["alter_order_columns"](spark, source, target, run_time).first()[-1]
        )
        assert (snapshot_row.order_cost, snapshot_row.order_status) == (20, "Pending")
    assert statuses == ["Pending", "Delivered"]
