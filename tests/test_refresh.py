import shutil
from pathlib import Path

import pytest

from tests.awkward import generate_bronze_rows
from tests.compare import assert_matches_reference_sql, assert_rows_equal, to_tuples
from tests.failures import crash_after, crash_before, crash_before_commit, unreadable
from tests.rows import (
    DAYS,
    MINUTES,
    time_at,
    create_bars_df,
    list_data_files,
    make_bronze_row,
    create_df,
    append_rows,
    create_trades_df,
)
from tickloom.operators.trades import STRICT_RULES
from tickloom.plans.gold import BarsTable
from tickloom.plans.publish import load_published_view
from tickloom.plans.refresh import refresh, refresh_bars
from tickloom.plans.silver import SilverTable, refresh_silver
from tickloom.queries import get_all_queries, layers
from tickloom.queries.defaults import AS_OF
from tickloom.sources import files
from tickloom.sources.inputs import BRONZE_TRADES, HOSTED_FORECASTS
from tickloom.sources.sinks import Load, MergeSink, BatchOrigin, CheckpointMismatchError
from tickloom.streaming.runner import Pace

FIRST_LOAD = [
    make_bronze_row("untouched", 0),
    make_bronze_row("redelivered", 1 * DAYS),
    make_bronze_row("moved", 2 * DAYS),
    make_bronze_row("voided", 3 * DAYS),
    make_bronze_row("neighbour", 3 * DAYS + 1),
    make_bronze_row("repaired", 4 * DAYS, None),
    make_bronze_row("stays void", 5 * DAYS, 0.0),
]
SECOND_LOAD = [
    make_bronze_row("redelivered", 1 * DAYS, lag_ms=9000),
    make_bronze_row("moved", 4 * DAYS + MINUTES, symbol="BBB"),
    make_bronze_row("voided", 3 * DAYS, 0.0, lag_ms=9000),
    make_bronze_row("repaired", 4 * DAYS),
    make_bronze_row("stays void", 0),
    make_bronze_row(None, 0),
]


def merge(spark, silver, rows, batch_id):
    silver.merge(
        create_df(spark, BRONZE_TRADES, rows), BatchOrigin("a stream", batch_id)
    )


def assert_matches_full_rebuild(spark, target_dir, rows):
    assert_rows_equal(
        SilverTable(spark, target_dir).trades(), create_trades_df(spark, rows)
    )
    assert_rows_equal(
        BarsTable(spark, target_dir).table.read(), create_bars_df(spark, rows)
    )


def test_incremental_load_updates_only_affected_trades_and_bars(spark, folder):
    silver = SilverTable(spark, folder)
    bars = BarsTable(spark, folder)
    merge(spark, silver, FIRST_LOAD, 0)
    bars.catch_up(silver)
    bar_files = list_data_files(bars.table.path)
    merge(spark, silver, SECOND_LOAD, 1)
    bars.catch_up(silver)

    assert_matches_full_rebuild(spark, folder, FIRST_LOAD + SECOND_LOAD)
    assert_rows_equal(
        silver.changes.read().select("trade_id", "change_type"),
        [
            *(
                (trade_id, f"update_{image}image")
                for trade_id in ("redelivered", "moved")
                for image in ("pre", "post")
            ),
            ("voided", "delete"),
            ("repaired", "insert"),
        ],
    )
    assert_rows_equal(
        bars.changes.read().select(
            "change_type", "symbol", "window_start", "trade_count"
        ),
        [
            ("delete", "AAA", time_at(2 * DAYS), None),
            ("update", "AAA", time_at(3 * DAYS), 1),
            ("insert", "AAA", time_at(4 * DAYS), 1),
            ("insert", "BBB", time_at(4 * DAYS + MINUTES), 1),
        ],
    )
    unchanged_partitions = {
        file.split("/")[0] for file in bar_files & list_data_files(bars.table.path)
    }
    assert unchanged_partitions == {"trade_date=2024-01-01", "trade_date=2024-01-02"}
    assert_rows_equal(
        silver.quality_log.read()
        .filter("failed > 0")
        .select("load_no", "rule_name", "failed"),
        [(0, "valid_price", 2), (1, "valid_price", 1), (1, "not_null_trade_id", 1)],
    )
    assert silver.table.read().filter("silver_processed_at IS NULL").isEmpty()


def test_merge_is_idempotent(spark, folder):
    silver = SilverTable(spark, folder)
    bars = BarsTable(spark, folder)
    merge(spark, silver, FIRST_LOAD, 0)
    bars.catch_up(silver)
    files_before = list_data_files(silver.table.path), list_data_files(bars.table.path)
    for batch_id in (0, 1):
        merge(spark, silver, FIRST_LOAD, batch_id)
        bars.catch_up(silver)

    assert (
        list_data_files(silver.table.path),
        list_data_files(bars.table.path),
    ) == files_before
    assert silver.changes.read().isEmpty() and bars.changes.read().isEmpty()
    assert_rows_equal(
        silver.quality_log.read().groupBy("load_no").count(), [(0, 5), (1, 5)]
    )


def test_merge_reads_and_rewrites_only_files_with_matching_ids(spark, folder):
    silver = SilverTable(spark, folder)
    merge(spark, silver, FIRST_LOAD, 0)
    initial_files = list_data_files(silver.table.path)
    new_rows = [make_bronze_row("late", 1), make_bronze_row("other", 2 * DAYS + 1)]
    updated_rows = [make_bronze_row("late", 3 * DAYS, 7.0)]
    with unreadable(Path(silver.table.path, file) for file in initial_files):
        merge(spark, silver, new_rows, 1)
        files_before = list_data_files(silver.table.path)
        merge(spark, silver, updated_rows, 2)

    (rewritten_file,) = files_before - list_data_files(silver.table.path)
    assert rewritten_file.startswith("trade_date=2024-01-01/segment=1_")
    assert_rows_equal(
        silver.trades(), create_trades_df(spark, FIRST_LOAD + new_rows + updated_rows)
    )


def test_refresh_loses_no_data_after_other_jobs_write_to_target(spark, folder):
    target_dir = f"{folder}/target"
    rows = [make_bronze_row("a", 0), make_bronze_row("b", 40 * DAYS)]
    bronze_path = append_rows(folder, BRONZE_TRADES, rows)
    refresh_bars(spark, bronze_path, target_dir)
    assert layers.silver_change_feed(spark, folder, target=target_dir).isEmpty()
    for load in (
        [make_bronze_row("c", 41 * DAYS)],
        [make_bronze_row("c", 42 * DAYS), make_bronze_row("a", 1, 0.0)],
    ):
        append_rows(folder, BRONZE_TRADES, load)
        rows += load
        changes_df = layers.silver_change_feed(spark, folder, target=target_dir)
    assert_rows_equal(
        changes_df.select("trade_id", "change_type"), [("c", "insert"), ("a", "delete")]
    )
    corrections_df = layers.bars_incremental_update(spark, folder, target=target_dir)
    assert_rows_equal(
        corrections_df.select("window_start", "change_type"),
        [(time_at(42 * DAYS), "insert"), (time_at(0), "delete")],
    )

    append_rows(folder, BRONZE_TRADES, [make_bronze_row("d", 5)])
    refresh_bars(spark, bronze_path, target_dir)
    assert_matches_full_rebuild(spark, target_dir, [*rows, make_bronze_row("d", 5)])


def test_silver_recovers_from_missing_checkpoint_but_not_missing_table(spark, folder):
    target_dir = f"{folder}/target"
    refresh_bars(spark, append_rows(folder, BRONZE_TRADES, FIRST_LOAD), target_dir)
    shutil.rmtree(f"{target_dir}/_checkpoints")
    refresh_bars(spark, append_rows(folder, BRONZE_TRADES, SECOND_LOAD), target_dir)
    assert_matches_full_rebuild(spark, target_dir, FIRST_LOAD + SECOND_LOAD)

    for subdir in ("silver_trades.parquet", "_merges"):
        shutil.rmtree(f"{target_dir}/{subdir}")
        with pytest.raises(CheckpointMismatchError, match="run a full refresh"):
            refresh_bars(spark, BRONZE_TRADES.path_in(folder), target_dir)


@pytest.mark.parametrize("mishap", ["progress lost", "died while replacing"])
def test_full_refresh_applies_new_rules_in_place_and_resumes_incrementally(
    spark, folder, mishap
):
    target_dir = f"{folder}/target"
    negative_lag_rows = [make_bronze_row("early", 9 * DAYS, lag_ms=-1)]
    bronze_path = append_rows(folder, BRONZE_TRADES, FIRST_LOAD + negative_lag_rows)
    refresh_bars(spark, bronze_path, target_dir)
    with pytest.raises(ValueError, match="other rules"):
        SilverTable(spark, target_dir, STRICT_RULES).merge(
            create_df(spark, BRONZE_TRADES, negative_lag_rows)
        )

    if mishap == "progress lost":
        for state_dir in Path(target_dir).glob("_*"):
            shutil.rmtree(state_dir)
    else:
        with crash_before(files, "move_into"):
            refresh_bars(spark, bronze_path, target_dir, STRICT_RULES, full=True)
    refresh_bars(spark, bronze_path, target_dir, STRICT_RULES, full=True)
    assert_matches_full_rebuild(spark, target_dir, FIRST_LOAD)

    with unreadable(list(Path(bronze_path).glob("*.parquet"))):
        refresh_bars(
            spark,
            append_rows(folder, BRONZE_TRADES, SECOND_LOAD + negative_lag_rows),
            target_dir,
            STRICT_RULES,
        )
    assert_matches_full_rebuild(spark, target_dir, FIRST_LOAD + SECOND_LOAD)


def test_stored_forecast_outlook_reports_trend_and_next_hour_ignoring_hosted_forecasts(
    spark, folder
):
    slopes = {"UP": 1, "DOWN": -1, "FLAT": 0}
    rows = [
        make_bronze_row(
            f"{symbol}{minute}", minute * MINUTES, 100.0 + slope * minute, symbol=symbol
        )
        for symbol, slope in slopes.items()
        for minute in range(10)
    ]
    append_rows(folder, BRONZE_TRADES, rows)
    append_rows(
        folder, HOSTED_FORECASTS, [(time_at(DAYS), "UP", 1.0, None, None, time_at(0))]
    )
    outlook_df = layers.stored_forecast_outlook(
        spark, folder, time_at(30 * MINUTES), folder
    )
    expected = [
        ("UP", 109, 140, "ALTA"),
        ("DOWN", 91, 140, "BAIXA"),
        ("FLAT", 100, 140, "LATERAL"),
    ]
    assert_rows_equal(
        outlook_df.select("symbol", "last_close", "forecast_points", "trend"), expected
    )

    stored_df = spark.read.parquet(f"{folder}/price_forecast.parquet")
    next_hour_avg_df = (
        stored_df.filter("ds > issued_at AND ds <= issued_at + INTERVAL 1 HOUR")
        .groupBy("symbol")
        .avg("y_forecast")
    )
    assert_rows_equal(outlook_df.select("symbol", "forecast_1h"), next_hour_avg_df)


def test_bars_catch_up_with_several_loads_at_once(spark, folder):
    silver = SilverTable(spark, folder)
    bars = BarsTable(spark, folder)
    loads = [
        [make_bronze_row("a", 0)],
        [make_bronze_row("fleeting", 60), make_bronze_row("b", 1)],
        [make_bronze_row("fleeting", 61, 0.0)],
    ]
    for batch_id, rows in enumerate(loads):
        merge(spark, silver, rows, batch_id)
        if batch_id != 1:
            bars.catch_up(silver)
    assert_rows_equal(
        bars.changes.read().select("change_type", "window_start", "trade_count"),
        [("update", time_at(0), 2)],
    )


@pytest.mark.parametrize(
    "crash",
    [
        lambda: crash_after(Load, "add"),
        lambda: crash_after(MergeSink, "_mark"),
        lambda: crash_after(Load, "log"),
        lambda: crash_after(files, "move_into"),
        crash_before_commit,
    ],
    ids=[
        "table written",
        "marker written",
        "log written",
        "partly moved",
        "batch applied",
    ],
)
def test_silver_retry_causes_no_data_loss_or_duplicates(spark, folder, crash):
    for load in (FIRST_LOAD, SECOND_LOAD):
        bronze_path = append_rows(folder, BRONZE_TRADES, load)
        with crash():
            refresh_silver(spark, bronze_path, folder)
        silver = refresh_silver(spark, bronze_path, folder)
    assert_rows_equal(
        silver.trades(), create_trades_df(spark, FIRST_LOAD + SECOND_LOAD)
    )
    assert (silver.changes.read().count(), silver.quality_log.read().count()) == (6, 10)


@pytest.mark.parametrize(
    ("step", "logged_moves"),
    [((Load, "log"), []), ((MergeSink, "_mark"), [(1, "insert"), (2, "delete")])],
    ids=["before the load counts", "after it counts"],
)
def test_bars_retry_succeeds_after_newer_silver_load(spark, folder, step, logged_moves):
    silver = SilverTable(spark, folder)
    bars = BarsTable(spark, folder)
    merge(spark, silver, FIRST_LOAD, 0)
    bars.catch_up(silver)
    merge(spark, silver, SECOND_LOAD, 1)
    with crash_after(*step):
        bars.catch_up(silver)
    third_load = [make_bronze_row("moved", 6 * DAYS)]
    merge(spark, silver, third_load, 2)
    bars.catch_up(silver)
    assert_matches_full_rebuild(spark, folder, FIRST_LOAD + SECOND_LOAD + third_load)
    bar_changes_df = (
        bars.changes.read().filter("symbol = 'BBB'").select("load_no", "change_type")
    )
    assert_rows_equal(bar_changes_df, logged_moves)


def test_refresh_resumes_after_empty_initial_load(spark, folder):
    bronze_path = append_rows(folder, BRONZE_TRADES, [])
    assert refresh(spark, bronze_path, folder, AS_OF).forecasts().isEmpty()
    append_rows(folder, BRONZE_TRADES, FIRST_LOAD)
    refresh_bars(spark, bronze_path, folder)
    assert_matches_full_rebuild(spark, folder, FIRST_LOAD)


def test_rebuild_overwrites_existing_bars(spark, folder):
    bars = BarsTable(spark, folder)
    for rows in (FIRST_LOAD, SECOND_LOAD):
        bars.rebuild(create_trades_df(spark, rows))
    assert_rows_equal(bars.table.read(), create_bars_df(spark, SECOND_LOAD))


def test_reports_on_refreshed_tables_match_reports_on_raw_data(spark, folder):
    raw_dir = f"{folder}/raw"
    target_dir = f"{folder}/stored"
    rows = generate_bronze_rows(seed=11)
    refresh(spark, append_rows(raw_dir, BRONZE_TRADES, rows[:400]), target_dir, AS_OF)
    append_rows(raw_dir, BRONZE_TRADES, rows[400:900])
    bronze_path = append_rows(raw_dir, BRONZE_TRADES, rows[900:])
    refresh_silver(spark, bronze_path, target_dir, Pace(batch_files=1))
    lake = refresh(spark, bronze_path, target_dir, AS_OF)

    for name in (
        "trades_with_lag",
        "kpis_24h",
        "candlesticks",
        "filtered_measure",
        "training_series",
    ):
        assert_matches_reference_sql(
            get_all_queries()[name](spark, target_dir), name, raw_dir
        )
    assert_matches_reference_sql(lake.bars(), "gold_minute_bars", raw_dir)
    assert_rows_equal(
        load_published_view(spark, target_dir, "intraday").query(measures=["trades"]),
        [(lake.trades().count(),)],
    )
    assert (
        not get_all_queries()["dashboard_refresh"](spark, target_dir)
        .filter("passed")
        .isEmpty()
    )
    assert not get_all_queries()["kpi_forecast_1h"](spark, target_dir).isEmpty()

    forecast_rows = to_tuples(lake.forecasts())
    silver_files = list_data_files(SilverTable(spark, target_dir).table.path)
    refresh(spark, bronze_path, target_dir, AS_OF)
    assert_rows_equal(lake.forecasts(), forecast_rows)
    assert list_data_files(SilverTable(spark, target_dir).table.path) == silver_files


def test_dashboard_refresh_overwrites_all_four_datasets(spark, awkward_dir, folder):
    for as_of in (time_at(0), AS_OF):
        get_all_queries()["dashboard_refresh"](spark, awkward_dir, as_of, folder)
    for name in ("kpis_24h", "price_timeline", "buy_sell_flow", "rolling_summary"):
        assert_rows_equal(
            spark.read.parquet(f"{folder}/{name}.parquet"),
            get_all_queries()[name](spark, awkward_dir),
        )
