"""Tests for merging loads that are too large to broadcast."""

from collections import Counter
from pathlib import Path

from tests.compare import assert_rows_equal
from tests.rows import list_data_files, make_bronze_row, create_df, create_trades_df
from tickloom.operators.lookup import filter_by_hashes
from tickloom.plans.silver import SilverTable
from tickloom.session import defaults_applied
from tickloom.sources import sinks
from tickloom.sources.inputs import BRONZE_TRADES

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_large_hash_set_is_scanned_at_most_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = spark.range(200).selectExpr("id", "xxhash64(id) AS hash")
    hashes_df = (
        source_df.filter("id < 100")
        .select("hash")
        .mapInArrow(count_rows, "hash bigint")
    )
    assert_rows_equal(
        filter_by_hashes(source_df, hashes_df, broadcast_keys=20).select("id"),
        spark.range(100),
    )
    assert rows_read.value <= 200


def test_large_upsert_leaves_one_file_per_segment(spark, folder, monkeypatch):
    monkeypatch.setattr(sinks, "_BROADCAST_REMOVALS", 5)
    first_load = [make_bronze_row(str(i), i) for i in range(60)]
    second_load = [make_bronze_row(str(i), i + 1, 7.0) for i in range(0, 90, 3)]
    silver = SilverTable(spark, folder)
    with defaults_applied(spark, LARGE_TABLE_CONF):
        for load in (first_load, second_load):
            silver.merge(create_df(spark, BRONZE_TRADES, load))
    assert_rows_equal(
        silver.trades(), create_trades_df(spark, first_load + second_load)
    )
    assert set(
        Counter(
            Path(file).parent for file in list_data_files(silver.table.path)
        ).values()
    ) == {1}
