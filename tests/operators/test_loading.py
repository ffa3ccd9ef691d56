import pytest

from tallyhouse.operators.constraints import Positive, Required
from tallyhouse.operators.loading import (
    IdentityColumn,
    Table,
    bootstrap_table,
    insert,
    insert_explicit_ids,
    validate_new_rows,
    write_validated,
)
from tallyhouse.operators.mutations import delete_rows
from tallyhouse.sources.database import Database
from tallyhouse.sources.schemas import to_ddl
from tests.support import at, as_multiset, get_physical_plan, collect_tuples

TABLE = Table(
    "things",
    {"id": "bigint", "size": "int", "means": "string", "made": "timestamp_ntz"},
    rules=[Required("size"), Positive("size")],
    identity=IdentityColumn("id", seed=100, step=3),
    defaults={"means": "'Transfer'", "made": "run_time"},
)


@pytest.fixture
def database(spark, target):
    return Database(spark, target)


def add(database, *sizes):
    df = database.spark.createDataFrame([(size,) for size in sizes], "size int")
    with database.change() as change:
        inserted_df = insert(change, TABLE, df, number_by=["size"])
    return sorted(row.id for row in inserted_df.collect())


def test_omitted_columns_get_defaults_and_explicit_nulls_are_preserved(spark):
    now = at("01-28 10:30")
    assert collect_tuples(TABLE.single_row(spark, now, size="7")) == [
        (None, 7, "Transfer", now)
    ]
    assert collect_tuples(TABLE.single_row(spark, now, means=None, made=None)) == [
        (None,) * 4
    ]


def test_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="no column colour"):
        TABLE.single_row(spark, colour="red")


def test_positional_mapping_skips_identity_column(spark):
    assert TABLE.by_position(spark.sql("SELECT 1, 'a', NULL")).columns == [
        "size",
        "means",
        "made",
    ]


def test_rejected_rows_consume_no_ids_and_deleted_ids_are_not_reused(database):
    assert add(database, 5, None, -1, 2) == [100, 103]
    assert as_multiset(
        database.read(TABLE.quarantine).select("id", "reject_reason")
    ) == as_multiset([(None, "missing"), (None, "not_positive")])
    with database.change() as change:
        change.replace(TABLE.name, delete_rows(database.read(TABLE.name)))
    assert add(database, 9) == [106]


def test_identity_sequence_continues_after_explicit_ids(spark, database):
    with database.change() as change:
        change.replace(TABLE.name, TABLE.single_row(spark, id=500, size=1))
    assert add(database, 1) == [503]
    with database.change() as change:
        insert(change, TABLE, TABLE.single_row(spark, id=900, size=1))
    assert add(database, 1) == [903]


def test_conflicting_or_null_explicit_ids_are_quarantined(spark, database):
    add(database, 1)
    batch_df = spark.sql("FROM VALUES (100), (100), (7), (7), (NULL), (400) AS t(id)")
    with database.change() as change:
        outcomes_df = insert_explicit_ids(change, TABLE, batch_df)

    assert as_multiset(outcomes_df) == as_multiset(
        [
            (100, 2, "in_target"),
            (7, 2, "repeated"),
            (None, 1, "missing"),
            (400, 1, "inserted"),
        ]
    )
    assert as_multiset(database.read(TABLE.name).select("id")) == as_multiset(
        [(100,), (400,)]
    )
    assert database.read(TABLE.quarantine).count() == 5
    assert add(database, 1) == [403]


def feed(spark, *rows):
    return spark.createDataFrame([(*row, None) for row in rows], to_ddl(TABLE.columns))


def take(database, *rows):
    """Load (id, size, means) rows as a feed and return the new rows with their reject reasons."""
    validated_df = validate_new_rows(database, TABLE, feed(database.spark, *rows), {})
    with database.change() as change:
        write_validated(change, TABLE, validated_df)
    return as_multiset(validated_df.select("id", "size", "reject_reason"))


@pytest.fixture(params=["-1", "10m"], ids=["shuffled", "broadcast"])
def either_join(request, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": request.param})


def test_validation_scans_target_table_once(spark, database, either_join):
    take(database, (1, 5, "a"), (2, 5, "a"))
    validated_df = validate_new_rows(
        database, TABLE, feed(spark, (1, 5, "a"), (2, 6, "a"), (3, 5, "a")), {}
    )

    assert {row.id: row.reject_reason for row in validated_df.collect()} == {
        2: "in_target",
        3: None,
    }
    assert (
        get_physical_plan(validated_df)
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


def test_detects_duplicates_and_key_conflicts_with_null_and_repeated_ids(
    spark, database, either_join
):
    with database.change() as change:
        bootstrap_table(
            change,
            TABLE,
            feed(spark, (1, 5, None), (1, 5, None), (1, 6, "a"), (None, 5, "a")),
        )
    assert add(database, 5) == [4]
    assert take(database, (0, 5, "a"), (0, 6, "a"), (8, -1, None)) == as_multiset(
        [(0, 5, None), (0, 6, None), (8, -1, "not_positive")]
    )

    duplicates = [(1, 5, None), (1, 6, "a"), (0, 5, "a"), (0, 6, "a"), (8, -1, None)]
    new_rows = [
        (1, 5, ""),
        (0, 7, "a"),
        (0, None, "a"),
        (4, 5, "a"),
        (8, 1, None),
        (None, 5, "a"),
    ]
    assert take(database, *duplicates, *new_rows, *new_rows) == as_multiset(
        [
            (1, 5, "in_target"),
            (0, 7, "in_target"),
            (0, None, "missing"),
            (4, 5, "in_target"),
            (8, 1, None),
            (None, 5, None),
        ]
    )
    assert take(database) == as_multiset([])


def test_detects_duplicates_after_column_is_dropped(spark, database, either_join):
    with database.change() as change:
        bootstrap_table(change, TABLE, feed(spark, (1, 5, "a")))
    take(database, (2, 5, "a"))
    with database.change() as change:
        change.drop_column(TABLE.name, "means")

    reload_result = take(
        database, (1, 5, "a"), (1, 5, "b"), (1, 6, "a"), (2, 5, "a"), (2, 5, "b")
    )
    assert reload_result == as_multiset([(1, 6, "in_target"), (2, 5, "in_target")])
