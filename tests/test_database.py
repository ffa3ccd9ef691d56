from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.sources import database as database_module
from tallyhouse.sources.database import Database
from tallyhouse.sources.merging import MergeRule
from tallyhouse.sources.tables import SourceTables
from tests.support import at, as_multiset, dump_database, collect_tuples


@pytest.fixture
def database(spark, target):
    database = Database(spark, target)
    with database.change("first") as txn:
        txn.replace_all({"a": spark.range(2), "b": spark.range(1)})
    return database


def test_failed_write_rolls_back_and_leaves_no_files(spark, database, target):
    before = dump_database(database)
    paths_before = set(Path(target).iterdir())
    with pytest.raises(Exception, match="made to fail"), database.change(
        "second"
    ) as txn:
        txn.replace("a", spark.range(5))
        txn.replace(
            "b", spark.range(1).select(F.raise_error("made to fail").cast("int"))
        )

    reopened = Database(spark, target)
    assert dump_database(reopened) == before
    assert reopened.has_run("first") and not reopened.has_run("second")
    assert set(Path(target).iterdir()) == paths_before


def test_reader_has_snapshot_isolation(spark, database, target):
    reader = Database(spark, target)
    with database.change() as txn:
        txn.replace("a", database.read("a").filter("id > 0"))
    assert (reader.read("a").count(), database.read("a").count()) == (2, 1)


def test_commit_from_stale_writer_is_rejected(spark, database, target):
    stale_writer = Database(spark, target)
    with database.change() as txn:
        txn.append("a", spark.range(1))
    with pytest.raises(FileExistsError), stale_writer.change() as txn:
        txn.append("a", spark.range(9))
    assert Database(spark, target).read("a").count() == 3


def test_append_allows_new_columns_but_rejects_type_changes(spark, database):
    with database.change() as txn:
        txn.append("b", spark.sql("SELECT 5L AS id, 'x' AS note"))
    assert as_multiset(database.read("b")) == as_multiset([(0, None), (5, "x")])
    with pytest.raises(ValueError, match="b.id is bigint"), database.change() as txn:
        txn.append("b", spark.sql("SELECT 'x' AS id"))


def test_computed_columns_evaluate_on_read_and_block_dropping_inputs(spark, database):
    with database.change() as txn:
        txn.add_computed_column("b", "later", "id + year(run_time)")
    assert collect_tuples(database.read("b", at("2031-01-01"))) == [(0, 2031)]
    with pytest.raises(AnalysisException), database.change() as txn:
        txn.append("b", spark.sql("SELECT 'x' AS note"))
        txn.drop_column("b", "id")


def test_append_does_not_restore_dropped_column(spark, database):
    wide_df = spark.sql("SELECT 5L AS id, 'x' AS note")
    with database.change() as txn:
        txn.append("b", wide_df)
        txn.drop_column("b", "note")
        txn.append("b", wide_df)
    assert database.read("b").columns == ["id"]


def test_compaction_preserves_merged_table_contents(spark, target, monkeypatch):
    monkeypatch.setattr(database_module, "MAX_MERGED_PARTS", 2)
    database = Database(spark, target)
    latest, sums = {}, {}
    for batch in (
        [(1, 5), (2, 1)],
        [(1, -1)],
        [(3, 2), (2, 7)],
        [(1, 4), (3, -2)],
        [(2, 3)],
    ):
        batch_df = spark.createDataFrame(batch, "key int, value bigint")
        with database.change() as txn:
            flagged_df = batch_df.withColumn("gone", F.col("value") < 0)
            txn.merge("latest", flagged_df, MergeRule(["key"], removed_by="gone"))
            txn.merge("sums", batch_df, MergeRule(["key"], summed=["value"]))
        latest = {
            key: value for key, value in (latest | dict(batch)).items() if value >= 0
        }
        sums |= {key: sums.get(key, 0) + value for key, value in batch}

        reader = Database(spark, target)
        assert dump_database(reader) == {
            "latest": as_multiset([*latest.items()]),
            "sums": as_multiset([*sums.items()]),
        }
        assert len(reader.tables["sums"].parts) <= 2


def test_table_resolves_to_first_source_containing_it(spark, messy, target):
    with Database(spark, target).change() as txn:
        txn.replace("rooms", SourceTables(spark, messy)["rooms"].limit(1))
    tables = SourceTables(spark, [target, messy])

    assert (tables["rooms"].count(), tables["bookings"].count()) == (1, 600)
    with pytest.raises(FileNotFoundError, match="bookings"):
        SourceTables(spark, target)["bookings"]


def test_compaction_bounds_part_count_across_appends(spark, target):
    database, max_parts = Database(spark, target), 0
    for i in range(50):
        with database.change() as txn:
            txn.append("log", spark.range(i, i + 1, numPartitions=1))
        max_parts = max(max_parts, len(database.tables["log"].parts))
    assert max_parts < 2 * database_module.PARTS_PER_COMPACTION
    assert as_multiset(Database(spark, target).read("log")) == as_multiset(
        spark.range(50)
    )
