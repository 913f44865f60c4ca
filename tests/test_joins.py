from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskweave.operators.joins import KeySet, join_lookup
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(6000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salting_does_not_change_the_result(spark, skewed, how):
    lookup_df = spark.range(0, 8000, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("payload")
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, "key", how, hot_key_rows=100),
        skewed.join(lookup_df, "key", how),
    )


def test_hot_key_is_spread_across_partitions(spark, skewed, many_partitions):
    joined_df = join_lookup(
        skewed, spark.range(6000).toDF("key"), "key", hot_key_rows=100
    )
    rows_per_task = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("key == 0")
        .task.value_counts()
    )
    assert rows_per_task.sum() == 2000 and rows_per_task.max() <= 1000


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_restrict_preserves_row_counts_for_matching_keys(spark, skewed, max_broadcast):
    keys = KeySet.of(
        spark.createDataFrame([(0,), (0,), (1,), (-5,)], "key long"),
        "key",
        max_broadcast,
    )
    assert dict(keys.restrict(skewed).groupBy("key").count().collect()) == {
        0: 2000,
        1: 1,
    }
    assert keys.prefilter(skewed).count() == (2001 if max_broadcast else 6000)


@pytest.mark.parametrize(
    ("max_broadcast", "most_strangers"), [(1000, 0.005), (250, 0.06), (50, 0.5)]
)
def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(
    spark, max_broadcast, most_strangers
):
    keys = KeySet.of(spark.range(0, 100_000, 50).toDF("key"), "key", max_broadcast)
    df = spark.range(200_000).selectExpr(
        "CAST(NULLIF(id % 100000, 7) AS int) AS key", "id AS payload"
    )
    filtered_df = keys.prefilter(df)
    assert "hashpartitioning" not in get_physical_plan(
        filtered_df
    ) and "BroadcastHashJoin" in get_physical_plan(filtered_df)
    assert_same_rows(filtered_df.where("key % 50 = 0"), df.where("key % 50 = 0"))
    assert filtered_df.where("key % 50 != 0").count() < most_strangers * 196_000
