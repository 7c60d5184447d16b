from pyspark.sql import functions as F

from martwright.operators.joins import anti_join, lookup_join, semi_join
from martwright.operators.latest import earliest_per_key, latest_per_key
from tests.support.compare import assert_same_rows
from tests.support.plans import get_executed_plan, get_plan
from tests.support.settings import spark_settings
from tests.support.tables import frame

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = frame(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = frame(spark, "key int, name string", [(1, "a"), (1, "b"), (None, "c")])
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]).collect(),
        [(1, "a"), (1, "b"), (2, None), (None, None)],
    )
    null_safe_df = lookup_join(df, lookup_df, ["key"], "inner", nulls_match=True)
    assert_same_rows(null_safe_df.collect(), [(1, "a"), (1, "b"), (None, "c")])


def test_semi_and_anti_joins_are_complementary(spark):
    left_df = frame(spark, "key int", [(1,), (1,), (2,), (None,)])
    right_df = frame(spark, "key int", [(1,), (1,), (3,), (None,)])
    assert_same_rows(semi_join(left_df, right_df, ["key"]).collect(), [(1,), (1,)])
    assert_same_rows(anti_join(left_df, right_df, ["key"]).collect(), [(2,), (None,)])


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark):
    key = F.expr("if(id < 90000, 0, id)").alias("key")
    df = spark.range(100_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        return "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )

    with spark_settings(spark, SKEW_JOIN_SETTINGS):
        assert uses_skew_join(lookup_join(df, counts_df, ["key"]))
        assert not uses_skew_join(df.join(counts_df, "key", "left"))


def test_deduplication_groups_null_keys_and_sorts_null_times_first(spark):
    df = frame(
        spark,
        "key int, time int, id int",
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (None, 1, 3), (None, 2, 4)],
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["time", "id"]).collect(), [(1, 5, 2), (None, 2, 4)]
    )
    assert_same_rows(
        earliest_per_key(df, ["key"], ["time", "id"]).collect(),
        [(1, None, 9), (None, 1, 3)],
    )


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark):
    df = frame(spark, "key int, time int", [(1, 1), (1, 2)])
    pre_shuffle_plan = get_plan(latest_per_key(df, ["key"], ["time"])).partition(
        "Exchange hashpartitioning"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
