"""Tests that a refresh scans its inputs only once."""

from pathlib import Path

from pyspark import StorageLevel

from tests.compare import assert_rows_equal
from tests.failures import crash_before
from tests.reads import get_cached_rdd_ids, with_row_counter
from tests.rows import (
    time_at,
    create_bars_df,
    make_bronze_row,
    create_df,
    append_rows,
    create_trades_df,
)
from tickloom.plans.gold import PRICE_FORECAST
from tickloom.plans.lake import Lake
from tickloom.plans.silver import SilverTable, refresh_silver
from tickloom.queries import layers
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.sinks import Load
from tickloom.sources.table import Table

EDGE_CASE_LOAD = [
    *[make_bronze_row("copied", 0), make_bronze_row(None, 1)] * 2,
    make_bronze_row("voided", 2),
    make_bronze_row("voided", 3, None),
    make_bronze_row("no symbol", 4, symbol=None),
    make_bronze_row("absurd", 5, trade_time=2**62),
]


def test_each_refresh_mode_scans_bronze_once_and_counts_rule_failures(
    spark, folder, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)
    original_read_stream = Table.read_stream
    monkeypatch.setattr(
        Table,
        "read_stream",
        lambda *args: with_row_counter(original_read_stream(*args), row_counter),
    )
    amendment = [make_bronze_row("copied", 6, 7.0)]
    for batch, full_refresh, expected_reads in [
        (EDGE_CASE_LOAD, False, 8),
        (amendment, False, 1),
        ([], True, 9),
    ]:
        row_counter.value = 0
        silver = refresh_silver(
            spark, append_rows(folder, BRONZE_TRADES, batch), folder, full=full_refresh
        )
        assert row_counter.value == expected_reads

    assert_rows_equal(
        silver.trades(), create_trades_df(spark, EDGE_CASE_LOAD + amendment)
    )
    failures_df = (
        silver.quality_log.read_loads([2]).filter("failed > 0").drop("rule_action")
    )
    assert_rows_equal(
        failures_df,
        [
            ("valid_price", 3, 1),
            ("not_null_trade_id", 3, 1),
            ("representable_time", 8, 1),
        ],
    )


def test_batch_is_persisted_disk_only_and_unpersisted_on_failure(
    spark, folder, monkeypatch
):
    storage_levels = []
    original_merge = SilverTable.merge
    cached_ids_before = get_cached_rdd_ids(spark)

    def merge_spy(silver, rows, origin):
        storage_levels.append(rows.storageLevel)
        original_merge(silver, rows, origin)

    monkeypatch.setattr(SilverTable, "merge", merge_spy)
    with crash_before(Load, "new_rows"):
        refresh_silver(
            spark, append_rows(folder, BRONZE_TRADES, EDGE_CASE_LOAD), folder
        )
    assert storage_levels == [StorageLevel.DISK_ONLY]
    assert get_cached_rdd_ids(spark) <= cached_ids_before


def test_merge_builds_one_bitmap_each_for_duplicate_and_existing_ids(spark, folder):
    silver = SilverTable(spark, folder)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    second_batch = [
        *EDGE_CASE_LOAD,
        make_bronze_row("copied", 6, 7.0),
        make_bronze_row("new", 7),
    ]
    silver.merge(create_df(spark, BRONZE_TRADES, EDGE_CASE_LOAD))
    bitmaps_before = set(checkpoint_dir.glob("bitmap-*"))
    silver.merge(create_df(spark, BRONZE_TRADES, second_batch))
    assert_rows_equal(silver.trades(), create_trades_df(spark, second_batch))
    assert len(set(checkpoint_dir.glob("bitmap-*")) - bitmaps_before) == 2


def test_state_snapshot_scans_bars_once_and_totals_only_non_null_symbols_with_bars(
    spark, folder, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)
    rows_with_bars = [*EDGE_CASE_LOAD, make_bronze_row("last", 60, 7.0, lag_ms=-1)]
    append_rows(
        folder,
        BRONZE_TRADES,
        [*rows_with_bars, make_bronze_row("unbarred", 0, symbol="BBB")],
    )
    append_rows(
        folder,
        PRICE_FORECAST,
        [(time_at(60), symbol, 2.0, 1.0, 3.0, time_at(0)) for symbol in ("AAA", "CCC")],
    )
    monkeypatch.setattr(
        Lake,
        "bars",
        lambda lake: with_row_counter(
            create_bars_df(spark, rows_with_bars), row_counter
        ),
    )

    null_totals = (None,) * 4
    expected = [
        (1, "AAA", 2, 1, 2, 1, 2, 107, time_at(60), 7),
        (1, "BBB", 1, 0, 0, 0, *null_totals),
        (1, "CCC", 0, 0, 0, 1, *null_totals),
        (1, None, 1, 0, 1, 0, *null_totals),
    ]
    assert_rows_equal(layers._snapshot_stored_state(Lake(spark, folder), 1), expected)
    assert row_counter.value == 3
