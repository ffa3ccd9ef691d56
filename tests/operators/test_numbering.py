import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import join_by_position, number_rows
from tests.support import as_multiset, collect_tuples

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.mark.parametrize("partitions", [1, 9])
def test_row_numbers_are_gapless_regardless_of_partitioning(spark, partitions):
    df = spark.range(0, 7_000, 7).repartition(partitions)
    predicate = F.when(F.col("id") % 5 != 0, F.col("id") % 3 != 0)
    numbered = number_rows(df, ["id"], "number", first=100, step=3, where=predicate)

    matching_ids = [n for n in range(0, 7_000, 7) if n % 5 and n % 3]
    expected = {n: 100 + 3 * position for position, n in enumerate(matching_ids)}
    assert dict(collect_tuples(numbered.rows)) == {
        n: expected.get(n) for n in range(0, 7_000, 7)
    }
    assert numbered.last == max(expected.values())


def test_empty_input_assigns_no_row_numbers(spark):
    numbered = number_rows(spark.range(0), ["id"], "number")
    assert numbered.last is None
    assert numbered.rows.dtypes == [("id", "bigint"), ("number", "bigint")]


def test_join_by_position_truncates_to_shorter_input(spark):
    names_df = spark.createDataFrame([("b",), (None,), ("a",)], "name string")
    joined_df = join_by_position(
        names_df, spark.range(50, 0, -10), ["name"], ["id"], "n"
    )
    assert as_multiset(joined_df) == as_multiset(
        [(1, None, 10), (2, "a", 20), (3, "b", 30)]
    )
    assert join_by_position(names_df, spark.range(0), ["name"], ["id"], "n").isEmpty()
