import json
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from tests.compare import assert_rows_equal, to_dicts
from tests.rows import (
    HOURS,
    MINUTES,
    time_at,
    create_bars_df,
    make_bronze_row,
    create_df,
    append_rows,
)
from tickloom.clock import DAY, HOUR
from tickloom.metrics.fields import Format, Formula, time_bucket
from tickloom.metrics.forecast import FORECAST, build_forecast_view
from tickloom.metrics.intraday import (
    INTRADAY,
    TRADES,
    build_intraday_view,
    notional_where,
    trades_per_minute,
)
from tickloom.metrics.timeline import TIMELINE, build_timeline_view
from tickloom.plans.lake import Lake
from tickloom.plans.publish import publish_views, load_published_view
from tickloom.plans.questions import VIEW_FACTORIES, Question, run_metric_query
from tickloom.queries.defaults import AS_OF
from tickloom.sources.inputs import BRONZE_TRADES, HOSTED_FORECASTS


@pytest.fixture(scope="module")
def bars(spark):
    sell_fields = {"taker_side": "Sell", "quantity": 2.0}
    bronze_rows = [
        make_bronze_row("a", 0, 100.0),
        make_bronze_row("b", 10, 104.0, is_block_trade=True, **sell_fields),
        make_bronze_row("c", 30, 98.0),
        make_bronze_row("d", 31, 102.0, quantity=4.0),
        make_bronze_row("e", 60, 101.0, **sell_fields),
        make_bronze_row("f", 1 * HOURS, 110.0),
        make_bronze_row("g", 8 * HOURS, 90.0),
    ]
    return create_bars_df(spark, bronze_rows)


@pytest.fixture(scope="module")
def view(bars):
    return build_intraday_view(bars)


def create_forecast_run_df(spark, *points):
    """Create a DataFrame for one forecast run from (second, forecast, lower, upper) tuples."""
    return create_df(
        spark,
        HOSTED_FORECASTS,
        [(time_at(second), "AAA", *values, time_at(0)) for second, *values in points],
    )


@pytest.mark.parametrize(
    ("definition", "sizes"),
    [(INTRADAY, (10, 30)), (FORECAST, (7, 20)), (TIMELINE, (7, 19))],
)
def test_fields_have_unique_names_and_complete_metadata(definition, sizes):
    fields = (*definition.dimensions, *definition.measures)
    assert (len(definition.dimensions), len(definition.measures)) == sizes
    assert len({field.name for field in fields}) == len(fields)
    assert all(all(field.metadata.values()) for field in fields)


@pytest.mark.parametrize("name", VIEW_FACTORIES)
def test_all_view_fields_are_queryable(spark, awkward_dir, name):
    view = VIEW_FACTORIES[name](Lake(spark, awkward_dir), AS_OF, None)
    dimensions = view.definition.dimensions
    measures = view.definition.measures
    result_df = view.query(
        [field.name for field in dimensions], [field.name for field in measures]
    )
    assert to_dicts(result_df)
    assert [column.metadata for column in result_df.schema] == [
        field.metadata for field in dimensions + measures
    ]


def test_five_minute_candle_matches_hand_computed_values(view):
    expected = {
        "open_price": 100,
        "close_price": 101,
        "mid_price": 101,
        "vwap": 101.6,
        "return_pct": 1,
        "taker_imbalance": 0.2,
        "block_share_pct": 20,
        "close_stddev": 0.5**0.5,
        "body_pct": 100 / 6,
        "upper_wick_pct": 50,
        "lower_wick_pct": 100 / 3,
        "candle_type": "Bullish",
    }
    result_df = view.query(
        measures=list(expected), where="ts_5m = timestamp '2024-01-01 00:00:00Z'"
    )
    assert_rows_equal(result_df, [tuple(expected.values())])


def test_single_price_candle_is_doji_with_null_body_and_stddev(view):
    result_df = view.since(time_at(8 * HOURS)).query(
        measures=["candle_type", "body_pct", "close_stddev", "range_pct"]
    )
    assert_rows_equal(result_df, [("Doji", None, None, 0)])


@pytest.mark.parametrize("grain", ["ts_5m", "ts_4h", "market_session"])
def test_trade_measures_match_minute_bar_measures(spark, awkward_dir, grain):
    lake = Lake(spark, awkward_dir)
    assert lake.market().definition is TRADES
    dimensions = ["symbol", grain]
    assert_rows_equal(
        lake.market().query(dimensions, TRADES.measures),
        lake.intraday().query(dimensions, TRADES.measures),
    )


def test_query_applies_having_and_order_by(view):
    hourly_df = view.query(
        ["ts_1h"],
        ["trades", "close_price"],
        having="trades = 1",
        order_by=["close_price"],
    )
    assert_rows_equal(
        hourly_df, [(time_at(8 * HOURS), 1, 90), (time_at(HOURS), 1, 110)], ordered=True
    )


def test_dimension_only_query_returns_distinct_values(view):
    assert_rows_equal(view.query(["market_session"]), [("Asia",), ("Europa",)])


def test_rollup_weights_inner_periods_equally(view):
    sessions_df = view.rollup(
        ["market_session"], ["ts_1h"], {"mean_range": ("avg", "range_usd")}
    )
    assert_rows_equal(sessions_df, [("Asia", 3), ("Europa", 0)])


def test_query_accepts_ad_hoc_fields(view):
    net_volume = Formula(
        "net", "Net", "", (), Format.QUANTITY, "{buy_volume} - {sell_volume}"
    )
    measures = [
        net_volume,
        trades_per_minute(120),
        notional_where("with_blocks", "block_trade_count > 0"),
    ]
    result_df = view.query([time_bucket("window_start", 120)], measures)
    assert_rows_equal(
        result_df,
        [(time_at(0), 3, 6 / 120, 814), (time_at(8 * HOURS), 1, 1 / 120, None)],
    )


def test_trailing_window_is_time_based(view):
    result_df = view.trailing("ts_1h", 8 * HOUR, ["trades", "open_price"]).drop(
        "symbol"
    )
    assert_rows_equal(
        result_df,
        [(time_at(0), 5, 100), (time_at(HOURS), 6, 100), (time_at(8 * HOURS), 2, 110)],
    )


def test_invalid_queries_raise_descriptive_errors(view):
    with pytest.raises(ValueError, match="no measure 'volme'.*volume"):
        view.query(measures=["volme"])
    with pytest.raises(ValueError, match="cannot combine close_stddev"):
        view.trailing("ts_1h", HOUR, ["close_stddev"])
    with pytest.raises(ValueError, match="not a bucket of time"):
        view.trailing("symbol", HOUR, ["volume"])
    with pytest.raises(ValueError, match="shorter than one bucket"):
        view.trailing("ts_4h", HOUR, ["volume"])
    with pytest.raises(ValueError, match="no view"):
        Question("daily")
    with pytest.raises(ValueError, match="second aggregation"):
        Question("intraday", over=["ts_1h"])
    with pytest.raises(ValueError, match="defines vwap already"):
        Question("intraday", define={"vwap": "1"})
    with pytest.raises(ValueError, match="not a dimension of the view's time"):
        INTRADAY.source_span({"symbol": (time_at(0), None)})


def test_metric_query_matches_direct_view_query(spark, awkward_dir):
    lake = Lake(spark, awkward_dir)
    since = AS_OF - 5 * HOUR
    query = Question(
        "intraday",
        ["symbol"],
        ["notional"],
        since,
        having="notional > 0",
        order_by=["notional:desc"],
    )
    expected_df = (
        lake.intraday()
        .since(since)
        .query(["symbol"], ["notional"], order_by=[desc("notional")])
    )
    assert_rows_equal(run_metric_query(query, lake, AS_OF), expected_df, ordered=True)


@pytest.mark.parametrize(
    ("name", "dimension", "condition"),
    [
        (
            "intraday",
            "ts_5m",
            "ts_5m BETWEEN TIMESTAMP '2024-01-24 13:47:00Z' AND TIMESTAMP '2024-01-30 13:47:00Z'",
        ),
        (
            "intraday",
            "trade_date",
            "trade_date BETWEEN DATE '2024-01-25' AND DATE '2024-01-30'",
        ),
        (
            "timeline",
            "ts",
            "ts BETWEEN TIMESTAMP '2024-01-24 13:47:00Z' AND TIMESTAMP '2024-01-30 13:47:00Z'",
        ),
    ],
)
def test_time_dimension_bounds_match_equivalent_where_clause(
    spark, awkward_dir, name, dimension, condition
):
    lake = Lake(spark, awkward_dir)
    query_args = (name, ["symbol", dimension], ["range_pct"])
    bounded_query = Question(
        *query_args, between={dimension: (AS_OF - 7 * DAY, AS_OF - DAY)}
    )
    assert_rows_equal(
        run_metric_query(bounded_query, lake, AS_OF),
        run_metric_query(Question(*query_args, where=condition), lake, AS_OF),
    )


def test_metric_query_can_define_conditional_and_derived_measures(spark, folder):
    append_rows(
        folder,
        BRONZE_TRADES,
        [
            make_bronze_row("a", 0, 10.0),
            make_bronze_row("b", 1, 20.0),
            make_bronze_row("c", MINUTES, 70.0),
        ],
    )
    custom_measures = {
        "rising": "sum(notional_usd) FILTER (WHERE close_price > open_price)",
        "share": "{rising} / {notional}",
    }
    query = Question("intraday", measures=list(custom_measures), define=custom_measures)
    assert_rows_equal(run_metric_query(query, Lake(spark, folder), AS_OF), [(30, 0.3)])


def test_risk_asymmetry_is_null_only_when_downside_is_zero(spark):
    forecast_df = create_forecast_run_df(
        spark, (0, 10.0, 9.0, 13.0), (60, 10.0, 10.0, 13.0)
    )
    assert_rows_equal(
        build_forecast_view(forecast_df).query(["ts"], ["risk_asymmetry"]),
        [(time_at(0), 3), (time_at(60), None)],
    )


def test_horizon_buckets_are_relative_to_last_forecast_point_even_if_null(spark):
    bucket_by_minute = {
        60: "0-1h",
        61: "1-4h",
        240: "1-4h",
        241: "4-12h",
        720: "4-12h",
        721: "12-24h",
    }
    forecast_df = create_forecast_run_df(
        spark,
        *((minute * MINUTES, 1.0, None, None) for minute in bucket_by_minute),
        (24 * HOURS, *[None] * 3),
    )
    expected = [
        (time_at(minute * MINUTES), bucket)
        for minute, bucket in bucket_by_minute.items()
    ]
    assert_rows_equal(
        build_forecast_view(forecast_df).query(["ts", "horizon_bucket"]), expected
    )


def test_timeline_orders_history_before_forecast_at_same_timestamp(spark, bars):
    timeline = build_timeline_view(
        bars, create_forecast_run_df(spark, (8 * HOURS, -5.0, None, 1.0))
    ).since(time_at(8 * HOURS))
    result_df = timeline.query(
        measures=["price_first", "price_last", "direction", "momentum", "has_band"]
    )
    assert_rows_equal(result_df, [(90, -5, "Baixa", None, "Sim")])


def test_publish_replaces_views_in_current_and_new_sessions(spark, folder):
    for price in (1.0, 2.0):
        source_dir = f"{folder}/lake-{price}"
        append_rows(source_dir, BRONZE_TRADES, [make_bronze_row("a", 0, price)])
        append_rows(
            source_dir,
            HOSTED_FORECASTS,
            [(time_at(60), "AAA", price, None, None, time_at(0))],
        )
        publish_views(Lake(spark, source_dir), folder, time_at(0))
    assert_rows_equal(
        spark.sql("SELECT market_session, close_price FROM metrics_intraday"),
        [("Asia", 2)],
    )
    assert_rows_equal(
        load_published_view(spark.newSession(), folder, "timeline").query(
            [], ["points", "price"]
        ),
        [(2, 2)],
    )
    view_metadata = json.loads(
        Path(folder, "metric_views", "intraday.json").read_text(encoding="utf-8")
    )
    assert view_metadata["measures"]["vwap"]["display_name"] == "VWAP"


def test_published_fields_are_queryable_in_plain_sql_from_another_session(
    spark, awkward_dir, folder
):
    lake = Lake(spark, awkward_dir)
    client_session = spark.newSession()
    publish_views(lake, folder, AS_OF)
    client_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    for name in ("intraday", "forecast", "timeline"):
        for statement in (
            Path(folder, "metric_views", f"{name}.sql")
            .read_text(encoding="utf-8")
            .split(";\n")[:-1]
        ):
            client_session.sql(statement)
        view_metadata = json.loads(
            Path(folder, "metric_views", f"{name}.json").read_text(encoding="utf-8")
        )
        expressions = [
            measure["expression"] for measure in view_metadata["measures"].values()
        ]
        dimensions = [
            dimension for dimension in view_metadata["dimensions"] if dimension != "ts"
        ]
        sql_result_df = client_session.sql(
            f"SELECT {', '.join(dimensions + expressions)} FROM {view_metadata['sql_name']} GROUP BY ALL"
        )
        assert_rows_equal(
            sql_result_df,
            VIEW_FACTORIES[name](lake, AS_OF, None).query(
                dimensions, list(view_metadata["measures"])
            ),
        )
