"""Bar corrections shuffle only minute-level rows and updated trades, never unchanged trades."""

import re

from tests.compare import assert_rows_equal
from tests.rows import (
    MINUTES,
    time_at,
    create_bars_df,
    make_bronze_row,
    create_df,
    create_trades_df,
)
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.changes import compute_bar_changes, find_changed_minutes
from tickloom.plans.silver import SilverTable
from tickloom.session import defaults_applied
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.table import materialize


def test_changed_minutes_of_single_load_exclude_only_redeliveries(spark, folder):
    first_load = [
        make_bronze_row(trade_id, minute * MINUTES)
        for minute, trade_id in enumerate(["redelivered", "voided", "moved"])
    ]
    second_load = [
        make_bronze_row("redelivered", 0, lag_ms=9000),
        make_bronze_row("voided", MINUTES, 0.0, lag_ms=9000),
        make_bronze_row("moved", 3 * MINUTES),
        make_bronze_row("new", 4 * MINUTES),
    ]
    silver = SilverTable(spark, folder)
    for load in (first_load, second_load):
        silver.merge(create_df(spark, BRONZE_TRADES, load))
    expected = [("AAA", time_at(minute * MINUTES)) for minute in (1, 2, 3, 4)]
    for is_single_load in (False, True):
        assert_rows_equal(
            find_changed_minutes(silver.changes.read(), is_single_load), expected
        )


def test_large_bar_correction_partially_aggregates_trades_before_shuffle(spark):
    rows = [make_bronze_row(str(minute), minute * MINUTES) for minute in range(3)]
    trades_df = materialize(create_trades_df(spark, rows), "trades")
    stored_bars_df = materialize(create_bars_df(spark, rows[:2]), "bars")
    changed_minutes_df = materialize(
        create_bars_df(spark, rows[1:]).select(BAR_KEY), "minutes"
    )
    with defaults_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes_df = compute_bar_changes(changed_minutes_df, trades_df, stored_bars_df)
        plan = changes_df._jdf.queryExecution().executedPlan().toString()
    plan_nodes = re.findall(r"Exchange|partial_min|FileScan parquet \[trade_id", plan)
    assert (
        plan_nodes[plan_nodes.index("FileScan parquet [trade_id") - 1] == "partial_min"
    )
    assert_rows_equal(
        changes_df.select("change_type", "window_start"),
        [("update", time_at(MINUTES)), ("insert", time_at(2 * MINUTES))],
    )
