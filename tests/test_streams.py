"""Test that streams produce the same final table regardless of batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import streaming
from tallyhouse.jobs import discover_jobs
from tallyhouse.sources.database import Database
from tallyhouse.sources.tables import SourceTables
from tallyhouse.streaming import runner
from tests.messy import generate_messy_tables
from tests.support import arrow_table, as_multiset, run_cases, sql, write_extract

JOBS = discover_jobs()
FEEDS = {
    "stream_stock_levels": ["shop_orders", "purchases"],
    "stream_order_intake": ["shop_orders"],
    "stream_daily_revenue": ["shop_orders"],
    "stream_cancellation_log": ["booking_updates"],
    "stream_booking_upserts": ["booking_updates"],
    "stream_unpaid_bookings": ["bookings", "booking_payments"],
}
NUM_CHUNKS = 4


def get_reference_result(source, job_name):
    return as_multiset(
        sql(source, (Path(streaming.__file__).parent / f"{job_name}.sql").read_text())
    )


def write_feed_chunks(base_dir, feeds, chunk_indices):
    """Write the selected chunks of each feed as Parquet files to simulate upstream deliveries."""
    tables = generate_messy_tables(seed=1)
    for feed in feeds:
        feed_dir = base_dir / f"{feed}.parquet"
        feed_dir.mkdir(exist_ok=True)
        for chunk_index in chunk_indices:
            chunk = arrow_table(feed, tables[feed][chunk_index::NUM_CHUNKS])
            pq.write_table(chunk, feed_dir / f"delivery-{chunk_index}.parquet")


def test_single_file_is_split_into_batches_and_processed_once(spark, messy, target):
    first_result = as_multiset(
        JOBS["stream_daily_revenue"](spark, messy, target, batches=3)
    )
    database = Database(spark, target)
    assert database.has_run("daily_revenue", 2)

    assert (
        as_multiset(JOBS["stream_daily_revenue"](spark, messy, target)) == first_result
    )
    assert Database(spark, target).version == database.version


@pytest.fixture(scope="module")
def replaced_files(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("replaced")
    tables = generate_messy_tables(seed=1)

    def run_job(name):
        source = root / name
        source.mkdir()
        for row_order in (slice(None), slice(None, None, -1)):
            partial_feeds = {
                feed: tables[feed][row_order][: len(tables[feed]) // 2 + 1]
                for feed in FEEDS[name]
            }
            write_extract(source, **tables | partial_feeds)
            result_df = JOBS[name](
                spark, str(source), str(root / f"{name}-target"), batches=1
            )
        return as_multiset(result_df)

    return run_cases(request, run_job)


def test_database_source_is_ingested_incrementally(spark, messy, tmp_path, target):
    upstream = Database(spark, tmp_path / "up")
    orders_df = SourceTables(spark, messy)["shop_orders"]
    for remainder in (0, 1):
        with upstream.change() as change:
            change.append(
                "shop_orders", orders_df.filter(f"order_id % 2 = {remainder}")
            )
        result_df = JOBS["stream_daily_revenue"](
            spark, [upstream.folder, messy], target, batches=1
        )

    assert as_multiset(result_df) == get_reference_result(messy, "stream_daily_revenue")
    assert (
        spark.read.parquet(f"{target}/inbox/shop_orders").count() == orders_df.count()
    )


def test_large_backlog_is_split_into_batches_by_byte_size(
    spark, messy, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_PARTITION", 1)
    write_feed_chunks(tmp_path, ["booking_updates"], range(NUM_CHUNKS))
    JOBS["stream_booking_upserts"](spark, [str(tmp_path), messy], target, batches=1)
    assert Database(spark, target).has_run("bookings", NUM_CHUNKS - 1)
