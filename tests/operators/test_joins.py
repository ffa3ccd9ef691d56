from pyspark.sql import functions as F

from tallyhouse.operators.joins import with_group_aggregates, with_match_flag
from tests.support import as_multiset, get_physical_plan


def test_group_aggregates_use_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    result_df = with_group_aggregates(df, ["key"], size=F.count("*"))

    assert sum(row.size == 20_000 for row in result_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(result_df)


def test_match_flag_does_not_duplicate_rows_or_match_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    keys_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert as_multiset(with_match_flag(df, keys_df, "found")) == as_multiset(
        [(1, True), (2, False), (None, False)]
    )
