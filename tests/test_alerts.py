"""Alert boundary tests: symbol ON is exactly at the threshold (no alert) and symbol PAST is just beyond it."""

from tests.compare import assert_rows_equal
from tests.failures import crash_before
from tests.rows import (
    HOURS,
    MINUTES,
    time_at,
    make_bronze_row,
    create_df,
    append_rows,
    create_trades_df,
)
from tickloom.plans.notices import publish_alert_notices, get_notice_sink
from tickloom.queries import alerts
from tickloom.sources import files
from tickloom.sources.inputs import BRONZE_TRADES, HOSTED_FORECASTS


def append_trades(folder, **trades_by_symbol):
    """Append each symbol's (offset_seconds, overrides) pairs to the bronze table as distinct trades."""
    rows = [
        make_bronze_row(f"{symbol}-{i}", offset_seconds, symbol=symbol, **overrides)
        for symbol, trades in trades_by_symbol.items()
        for i, (offset_seconds, overrides) in enumerate(trades)
    ]
    append_rows(folder, BRONZE_TRADES, rows)


def test_price_alert_requires_close_strictly_outside_latest_prior_band(spark, folder):
    closes = {"ON": 110.0, "PAST": 110.25, "ON_LOW": 90.0, "PAST_LOW": 89.75}
    append_trades(
        folder,
        **{
            symbol: [(HOURS, {"price": 500.0}), (HOURS + 1, {"price": close})]
            for symbol, close in closes.items()
        },
    )
    bands = {
        time_at(0): (1.0, 2.0),
        time_at(HOURS - 1): (90.0, 110.0),
        time_at(HOURS): (0.0, 999.0),
    }
    append_rows(
        folder,
        HOSTED_FORECASTS,
        [
            (time_at(HOURS), symbol, 100.0, *bands[issued_at], issued_at)
            for symbol in closes
            for issued_at in bands
        ],
    )
    result_df = alerts.alert_price_outside_band(spark, folder).select(
        "symbol", "issued_at", "breach"
    )
    assert_rows_equal(
        result_df,
        [
            ("PAST", time_at(HOURS - 1), "above"),
            ("PAST_LOW", time_at(HOURS - 1), "below"),
        ],
    )


def test_volume_alert_requires_over_twice_trailing_168_hour_mean(spark, folder):
    history = [
        (0, {"quantity": 100.0}),
        (HOURS, {"quantity": 3.0}),
        (50 * HOURS, {"quantity": 1.0}),
    ]
    last_offset = 169 * HOURS
    append_trades(
        folder,
        ON=[*history, (last_offset, {"quantity": 4.0})],
        PAST=[*history, (last_offset, {"quantity": 4.25})],
    )
    assert_rows_equal(
        alerts.alert_abnormal_volume(spark, folder),
        [("PAST", time_at(last_offset), 4.25, 2, 2.125)],
    )


def test_imbalance_alert_requires_magnitude_over_one_half(spark, folder):
    def make_order_flow(buy_quantity, sell_quantity):
        return [
            (0, {"quantity": buy_quantity}),
            (15 * MINUTES - 1, {"quantity": sell_quantity, "taker_side": "Sell"}),
        ]

    append_trades(
        folder,
        ON=make_order_flow(75.0, 25.0),
        PAST=make_order_flow(76.0, 24.0),
        ON_LOW=make_order_flow(25.0, 75.0),
        PAST_LOW=make_order_flow(24.0, 76.0),
    )
    expected = [
        ("PAST", time_at(0), 0.52, "BUY", 100, 2),
        ("PAST_LOW", time_at(0), -0.52, "SELL", 100, 2),
    ]
    assert_rows_equal(alerts.alert_extreme_imbalance(spark, folder), expected)


def test_block_trade_alert_requires_three_in_same_hour(spark, folder):
    block_trade = {"is_block_trade": True}
    base_trades = [(0, block_trade), (1, block_trade), (2, {"quantity": 9.0})]
    append_trades(
        folder,
        ON=[*base_trades, (HOURS, block_trade)],
        PAST=[*base_trades, (HOURS - 0.001, block_trade)],
    )
    assert_rows_equal(
        alerts.alert_block_trades(spark, folder),
        [("PAST", time_at(0), 3, 300, "PAST-3", 100)],
    )


def test_stale_price_alert_requires_gap_over_five_minutes(spark, folder):
    append_trades(
        folder,
        ON=[(0, {}), (300, {})],
        PAST=[(0, {}), (300.001, {})],
        OPEN=[(299.999, {}), (601, {})],
    )
    expected = [
        ("PAST", time_at(0), time_at(300.001), 300_001, False),
        ("OPEN", time_at(299.999), time_at(600), 300_001, True),
    ]
    assert_rows_equal(alerts.alert_stale_price(spark, folder, time_at(600)), expected)


def test_lag_alert_requires_p95_over_five_seconds(spark, folder):
    def make_lagged_trades(p95_lag_ms):
        return [(0, {"lag_ms": lag}) for lag in [*[0] * 18, p95_lag_ms, 60_000]]

    append_trades(folder, ON=make_lagged_trades(5000), PAST=make_lagged_trades(5001))
    assert_rows_equal(
        alerts.alert_lag_p95(spark, folder), [("PAST", time_at(0), 20, 5001, 60_000)]
    )


def test_alert_is_published_once_and_withdrawn_when_late_trade_invalidates_it(
    spark, folder
):
    buy = make_bronze_row("buy", 0)
    sell = make_bronze_row("sell", 1, taker_side="Sell")

    def run_alerts(*rows):
        notices_df = publish_alert_notices(
            create_trades_df(spark, rows),
            create_df(spark, HOSTED_FORECASTS, []),
            folder,
            time_at(60),
        )
        return notices_df.select("alert_name", "notice")

    with crash_before(files, "move_into"):
        run_alerts(buy)
    assert_rows_equal(run_alerts(buy), [("alert_extreme_imbalance", "raised")])
    assert_rows_equal(run_alerts(buy), [])
    assert_rows_equal(run_alerts(buy, sell), [("alert_extreme_imbalance", "withdrawn")])
    assert_rows_equal(
        get_notice_sink(spark, folder).read().select("load_no", "notice"),
        [(1, "raised"), (3, "withdrawn")],
    )
