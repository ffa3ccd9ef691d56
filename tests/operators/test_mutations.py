import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.mutations import delete_rows, update_increment, update_where
from tests.support import as_multiset


@pytest.fixture
def rows(spark):
    return spark.sql("SELECT * FROM VALUES (1, 10L), (2, 20L), (NULL, 30L) AS t(a, b)")


def test_assignments_use_pre_update_values(rows):
    swapped_df = update_where(rows, F.col("a") > 1, {"a": F.col("b"), "b": F.col("a")})
    assert swapped_df.dtypes == rows.dtypes
    assert as_multiset(swapped_df) == as_multiset([(1, 10), (20, 2), (None, 30)])


def test_increment_sums_deltas_per_key_and_ignores_unmatched_keys(spark, rows):
    deltas_df = spark.sql(
        "FROM VALUES (1, -7), (1, -7), (2, NULL), (NULL, 5), (9, 5) AS t(a, n)"
    )
    updated_df = update_increment(rows, "b", deltas_df, "a", F.col("n"))
    assert as_multiset(updated_df) == as_multiset([(1, -4), (2, 20), (None, 30)])


def test_delete_keeps_rows_with_null_predicate_and_removes_all_without_predicate(rows):
    assert as_multiset(delete_rows(rows, F.col("a") > 1)) == as_multiset(
        [(1, 10), (None, 30)]
    )
    assert delete_rows(rows).isEmpty() and delete_rows(rows).schema == rows.schema
