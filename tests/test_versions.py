"""Tests for deduplicating versions without sorting or shuffling rows with unique keys."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.awkward import generate_bronze_rows
from tests.compare import assert_rows_equal
from tests.rows import make_bronze_row, create_df
from tickloom.operators.lookup import split_by_hashes
from tickloom.operators.trades import VERSION_ORDER
from tickloom.operators.versions import greatest_per_key, settle_repeats
from tickloom.sources.inputs import BRONZE_TRADES


def test_deduplicated_rows_are_latest_per_key_and_read_without_shuffle(spark):
    duplicates = [
        make_bronze_row(trade_id, second)
        for trade_id in (None, "copied")
        for second in (0, 1, 1)
    ]
    bronze_df = create_df(spark, BRONZE_TRADES, [*generate_bronze_rows(), *duplicates])
    deduplicated_df = settle_repeats(bronze_df, ["trade_id"], VERSION_ORDER)
    assert_rows_equal(
        deduplicated_df, greatest_per_key(bronze_df, ["trade_id"], VERSION_ORDER)
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan


@pytest.mark.parametrize(("words", "most"), [(1, 3000), (8, 1000), (2**20, 101)])
def test_bitmap_of_any_size_has_no_false_negatives_and_preserves_all_rows(
    spark, words, most
):
    df = spark.range(3000).toDF("word")
    row_hash = xxhash64("word")
    expected_df = df.filter("word % 30 = 0")
    candidates_df, unmatched_df = split_by_hashes(
        df, row_hash, expected_df.select(row_hash.alias("hash")), words
    )
    assert_rows_equal(candidates_df.union(unmatched_df), df)
    assert_rows_equal(candidates_df.filter("word % 30 = 0"), expected_df)
    assert candidates_df.count() <= most
