"""Check physical plans for performance problems that small test datasets would not reveal."""

import re
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.failures import unreadable
from tests.rows import DAYS, time_at, list_data_files, make_bronze_row, create_trades_df
from tickloom.clock import to_millis
from tickloom.plans.gold import BarsTable
from tickloom.plans.lake import Lake
from tickloom.plans.questions import Question, run_metric_query
from tickloom.queries import get_all_queries
from tickloom.queries.defaults import AS_OF, LOAD_CUTOFFS


def get_named_query_plan(spark, data_dir, name):
    return get_final_plan(get_all_queries()[name](spark, data_dir))


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name", ["kpis_24h", "candlesticks", "training_series", "forecast_accuracy"]
)
def test_lookback_filter_is_pushed_down_to_bronze_scan(spark, sample_dir, name):
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(trade_time,17",
        get_named_query_plan(spark, sample_dir, name),
    )


@pytest.mark.parametrize(
    "name", ["rolling_summary", "uncertainty_by_horizon", "alert_price_outside_band"]
)
def test_range_conditions_and_global_aggregates_avoid_nested_loop_joins(
    spark, sample_dir, name
):
    assert not re.search(
        "NestedLoop|Cartesian", get_named_query_plan(spark, sample_dir, name)
    )


def test_published_views_read_stored_bars_and_never_bronze(spark, awkward_dir):
    assert "trade_id" not in get_named_query_plan(
        spark, awkward_dir, "publish_metric_views"
    )


@pytest.mark.parametrize("dimension", ["ts_5m", "trade_date"])
def test_metric_query_pushes_down_only_lower_bound_to_bronze_scan(
    spark, sample_dir, dimension
):
    query = Question("intraday", measures=["vwap"], between={dimension: LOAD_CUTOFFS})
    plan = get_final_plan(run_metric_query(query, Lake(spark, sample_dir), AS_OF))
    start_ms, end_ms = map(to_millis, LOAD_CUTOFFS)
    assert re.search(
        rf"PushedFilters: \[[^]]*GreaterThanOrEqual\(trade_time,{start_ms}", plan
    )
    assert not re.search(rf"trade_time#\d+L <=? {str(end_ms)[:3]}", plan)


@pytest.mark.parametrize(
    "choice",
    [
        {"between": {"ts_5m": (time_at(DAYS), time_at(2 * DAYS - 1))}},
        {"between": {"trade_date": (time_at(DAYS), time_at(DAYS))}},
        {"where": "trade_date = DATE '2024-01-02'"},
    ],
    ids=["ts_5m", "trade_date", "condition"],
)
def test_metric_query_prunes_date_partitions_of_stored_bars(spark, folder, choice):
    bars = BarsTable(spark, folder)
    bars.rebuild(
        create_trades_df(
            spark,
            [make_bronze_row(str(day), day * DAYS, 1.0 + day) for day in range(3)],
        )
    )
    with unreadable(
        Path(bars.table.path, file)
        for file in list_data_files(bars.table.path)
        if "=2024-01-02" not in file
    ):
        assert_rows_equal(
            run_metric_query(
                Question("intraday", measures=["vwap"], **choice),
                Lake(spark, folder),
                AS_OF,
            ),
            [(2,)],
        )


@pytest.mark.parametrize(
    "name", ["alert_lag_p95", "forecast_walk_forward", "intraday_price_measures"]
)
def test_reused_trades_are_deduplicated_only_once(spark, awkward_dir, name):
    plan = get_named_query_plan(spark, awkward_dir, name)
    assert (
        len(re.findall(r"Aggregate\(key=\[trade_id#\d+\], functions=\[partial_", plan))
        == 1
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("trades_with_lag", 1), ("kpis_24h", 2), ("forecast_level_measures", 1)],
)
def test_reports_avoid_unnecessary_shuffles(spark, sample_dir, name, shuffles):
    assert get_named_query_plan(spark, sample_dir, name).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name", ["trailing_24h_measures", "alert_stale_price", "feed_connection_health"]
)
def test_windows_are_partitioned_by_time_block(spark, sample_dir, name):
    windows = re.findall(r"Window \[.*", get_named_query_plan(spark, sample_dir, name))
    assert windows and all("_block" in window for window in windows)
