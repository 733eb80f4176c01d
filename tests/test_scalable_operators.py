"""Tests that operators that split skewed groups match their single-task reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, unix_seconds

from tests.compare import assert_rows_equal
from tests.rows import HOURS, time_at, create_df
from tickloom.clock import DAY, HOUR
from tickloom.operators.lookup import filter_by_hashes
from tickloom.operators.percentiles import exact_percentile
from tickloom.operators.windows import (
    with_trailing_window,
    with_next_time,
    with_running_aggregate,
)
from tickloom.sources.inputs import LISTING_CHANGES
from tickloom.sources.table import Table

POINTS = Table("points", {"key": "string", "ts": "timestamp", "value": "bigint"})
COUNTS = Table("counts", {"key": "string", "value": "bigint", "occurrences": "bigint"})


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(7)
    group_sizes = {"dense": 400, "sparse": 20, "pair": 2, "single": 1}
    hours = {key: rng.sample(range(500), size) for key, size in group_sizes.items()}
    return create_df(
        spark,
        POINTS,
        [
            (key, time_at(hour * HOURS), rng.randint(-9, 9))
            for key in hours
            for hour in hours[key]
        ],
    )


@pytest.mark.parametrize("block", [HOUR, 3 * HOUR, DAY, 1000 * DAY], ids=str)
def test_next_time_matches_lead_across_time_buckets(points, block):
    expected_df = points.withColumn(
        "next_ts", lead("ts").over(Window.partitionBy("key").orderBy("ts"))
    )
    assert_rows_equal(
        with_next_time(points, ["key"], "ts", "next_ts", block), expected_df
    )


@pytest.mark.parametrize(
    ("aggregate", "include_current"), [(F.sum, True), (F.max, False)]
)
def test_running_aggregate_carries_across_days(points, aggregate, include_current):
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    assert_rows_equal(
        with_running_aggregate(
            points, ["key"], "ts", "result", aggregate, "value", include_current
        ),
        points.withColumn("result", aggregate("value").over(cumulative_window)),
    )


@pytest.mark.parametrize(
    ("hours", "include_current"), [(0, True), (1, False), (5, True), (168, False)]
)
def test_trailing_window_spans_time_buckets(points, hours, include_current):
    def sum_over(window):
        return {"result": F.sum("value").over(window)}

    key_window = Window.partitionBy("key").orderBy(unix_seconds("ts"))
    assert_rows_equal(
        with_trailing_window(
            points, ["key"], "ts", timedelta(hours=hours), sum_over, include_current
        ),
        points.withColumns(
            sum_over(key_window.rangeBetween(-hours * HOURS, include_current - 1))
        ),
    )


@pytest.mark.parametrize("percent", [0, 50, 95, 100])
def test_exact_percentile_matches_nearest_rank(spark, percent):
    rng = random.Random(8)
    groups = {
        "wide": [rng.randint(-(10**7), 10**7) for _ in range(500)],
        "tied": [rng.choice([-1, 0, 2**20 - 1, 2**20]) for _ in range(200)],
        "twenty": list(range(20)),
        "single": [5],
    }
    counts = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter(values).items()
    ]

    def nearest_rank_percentile(values):
        return min(
            value
            for value in values
            if sum(other <= value for other in values) * 100 >= percent * len(values)
        )

    expected = [
        (key, len(values), nearest_rank_percentile(values), max(values))
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentile(create_df(spark, COUNTS, counts), ["key"], percent), expected
    )


@pytest.mark.parametrize("broadcast_keys", [400, 10_000])
def test_filter_by_hashes_is_independent_of_range_count(spark, broadcast_keys):
    boundary_df = spark.createDataFrame(
        [(-3, -(2**63)), (-6, 2**63 - 1)], "id bigint, hash bigint"
    )
    df = spark.range(3000).selectExpr("id", "xxhash64(id) AS hash").union(boundary_df)
    expected_df = df.filter("id % 3 = 0")
    assert_rows_equal(
        filter_by_hashes(df, expected_df.select("hash"), broadcast_keys).select("id"),
        expected_df.select("id"),
    )
