"""Test that skew-safe joins and rankings match the standard results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from docfacts.operators import joins, ranking
from tests.support import bag, configured, make_df, physical_plan, tuples


@pytest.fixture
def skewed(spark):
    """Return 300 rows in eight partitions, where a third share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id END AS key"
    return spark.range(0, 300, 1, 8).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, skewed, how):
    lookup_df = make_df(
        spark,
        "key INT, value STRING",
        [(0, "hot"), (0, "twin"), (4, "cold"), (None, "x")],
    )
    assert bag(joins.lookup_join(skewed, lookup_df, ["key"], how)) == bag(
        skewed.join(lookup_df, "key", how)
    )


def test_distributes_hot_key_across_partitions(spark, at_scale, skewed):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(skewed, spark.range(300).toDF("key"), ["key"])
        partition_ids = [
            pid
            for key, pid in tuples(joined_df.select("key", F.spark_partition_id()))
            if key == 0
        ]
    assert (
        len(partition_ids) == 100 and max(map(partition_ids.count, partition_ids)) <= 50
    )


def test_distributes_hot_key_from_single_input_partition(spark, at_scale):
    df = spark.range(0, 400, 1, 1).withColumn("key", F.floor(F.col("id") / 400))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup_join(df, spark.range(300).toDF("key"), ["key"])
        partition_ids = tuples(joined_df.select(F.spark_partition_id()))
    assert (
        len(partition_ids) == 400
        and max(map(partition_ids.count, partition_ids)) <= 150
    )


def test_broadcasts_keys_only_within_size_threshold(
    spark, at_scale, skewed, monkeypatch
):
    def get_plan():
        return physical_plan(joins.semi_join_keys(skewed, spark.range(9).toDF("key")))

    assert "SortMergeJoin" in get_plan()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert (
        "BroadcastHashJoin" in get_plan()
        and "Exchange hashpartitioning" not in get_plan()
    )


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_returns_top_n_rows_per_group(spark, threshold):
    df = spark.range(0, 90, 1, 8).selectExpr("nullif(id % 2, 0) AS parity", "id")
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_rows = bag(ranking.top_per_group(df, ["parity"], [F.desc("id")], 2, "rank"))
    assert top_rows == bag([(None, 88, 1), (None, 86, 2), (1, 89, 1), (1, 87, 2)])


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        sorted_df = ranking.sort_with_skew(skewed, ranking.ascending("key"))
        numbered_df = ranking.with_row_numbers(sorted_df, "position")
    assert numbered_df.rdd.getNumPartitions() == 8
    sorted_keys = sorted(
        (key for (key,) in tuples(skewed)), key=lambda key: (key is None, key)
    )
    assert sorted(tuples(numbered_df)) == list(enumerate(sorted_keys, start=1))
