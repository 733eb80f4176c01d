"""Tests that salted joins match unsalted joins and spread skewed keys across partitions."""

import pytest
from pyspark.sql.functions import avg, spark_partition_id

from tests.compare import assert_rows_equal, to_tuples
from tickloom.operators.salting import NUM_BUCKETS, compute_salt_counts, salted_join
from tickloom.session import defaults_applied

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_matches_unsalted_join_for_null_unmatched_and_duplicate_keys(spark, how):
    left_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 50), 7) AS key", "id AS lane"
    )
    right_df = spark.range(45).selectExpr("nullif(id % 40, 9) AS key", "-id AS lane_")
    with defaults_applied(spark, SHUFFLE_JOIN_CONF):
        salted_df = salted_join(left_df, right_df, ["key"], how)
        expected_df = left_df.join(right_df, "key", how)
        assert salted_df.columns == expected_df.columns
        assert_rows_equal(salted_df, to_tuples(expected_df))


def test_spreads_identical_rows_across_partitions(spark):
    left_df = spark.range(0, 3000, numPartitions=60).selectExpr("id div 3000 AS key")
    right_df = spark.range(9).toDF("key")
    with defaults_applied(spark, SHUFFLE_JOIN_CONF):
        partition_ids_df = salted_join(left_df, right_df, ["key"]).select(
            spark_partition_id().alias("task")
        )
        partition_sizes = dict(partition_ids_df.groupBy("task").count().collect())
    assert (
        sum(partition_sizes.values()) == 3000 and max(partition_sizes.values()) <= 1500
    )


def test_replicates_only_the_skewed_key_bucket(spark):
    key_counts_df = spark.range(400_000).selectExpr(
        "id AS key", "if(id = 0, 200000, 1) AS rows"
    )
    salt_counts_df = key_counts_df.select(
        "key", compute_salt_counts(key_counts_df, ["key"], "rows").alias("lanes")
    )
    assert salt_counts_df.filter("key = 0").first().lanes == pytest.approx(
        NUM_BUCKETS / 6, abs=2
    )
    assert salt_counts_df.agg(avg("lanes")).first()[0] < 1.5


def test_empty_side_produces_no_matches(spark):
    non_empty_df = spark.range(2)
    empty_df = spark.range(0)
    assert salted_join(empty_df, non_empty_df, ["id"], "left").isEmpty()
    assert_rows_equal(salted_join(non_empty_df, empty_df, ["id"], "anti"), [(0,), (1,)])


def test_rejects_unsupported_join_type_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(2), spark.range(2), ["id"], "full")
    with pytest.raises(TypeError, match="id"):
        salted_join(spark.range(2), spark.range(2).selectExpr("int(id) AS id"), ["id"])
