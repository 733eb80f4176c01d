"""Boundary tests for reports, with hand-computed expected results. `time_at(0)` is 00:00 on a Monday."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal
from tests.rows import DAYS, HOURS, MINUTES, time_at, make_bronze_row, append_rows
from tickloom.clock import DAY, to_millis
from tickloom.queries import audits, dashboard, seasonality, venues
from tickloom.sources.inputs import BRONZE_TRADES, LOOKBACKS, SECOND_VENUE_TRADES

START_TIME_MS = to_millis(time_at(0))


def test_rolling_summary_includes_buckets_starting_within_lookback(spark, folder):
    now = 8 * DAYS
    prices = {
        now - 7 * DAYS: 50.0,
        now - 10 * MINUTES - 1: 90.0,
        now - 10 * MINUTES: 100.0,
        now + 1: 99.0,
    }
    append_rows(
        folder,
        BRONZE_TRADES,
        [
            make_bronze_row(str(second), second, price)
            for second, price in prices.items()
        ],
    )
    append_rows(
        folder, LOOKBACKS, [("9min", 9, 1), ("10min", 10, 2), ("1w", 10_080, 3)]
    )

    def run_summary(query, **options):
        return query(spark, folder, time_at(now), **options).select(
            "open_price", "current_price", "volume", "outcome"
        )

    flat_row = (99, 99, 1, "Estavel")
    assert_rows_equal(
        run_summary(dashboard.rolling_summary),
        [flat_row, (99, 100, 2, "Alta"), (90, 100, 3, "Alta")],
        ordered=True,
    )
    full_week_df = run_summary(dashboard.rolling_summary_first_last, longest=7 * DAY)
    assert_rows_equal(
        full_week_df,
        [flat_row, (100, 99, 2, "Queda"), (50, 99, 4, "Alta")],
        ordered=True,
    )


def test_row_at_watermark_is_late_and_trade_with_on_time_delivery_is_not_lost(
    spark, folder
):
    def make_delayed_row(trade_id, second):
        return make_bronze_row(trade_id, second, ingested_at=START_TIME_MS + 900_000)

    second_batch = [
        make_delayed_row("on", 300),
        make_delayed_row("after", 300.001),
        make_delayed_row("first", 0),
        make_delayed_row(None, 100),
    ]
    append_rows(folder, BRONZE_TRADES, [make_bronze_row("first", 600), *second_batch])
    expected = [
        (time_at(600), 1, None, 0, None, 0),
        (time_at(900), 4, START_TIME_MS + 300_000, 3, 300_000, 1),
    ]
    assert_rows_equal(audits.late_arrival_report(spark, folder), expected)


def test_reconciliation_counts_each_bronze_row_under_its_trade_date(spark, folder):
    cross_date_versions = [
        make_bronze_row("moved", DAYS - 0.001),
        make_bronze_row("moved", DAYS),
    ]
    other_rows = [
        make_bronze_row("copy", 0),
        make_bronze_row("copy", 0),
        make_bronze_row("next", 59),
    ]
    append_rows(
        folder,
        BRONZE_TRADES,
        [
            *cross_date_versions,
            *other_rows,
            make_bronze_row("void", 0, 0.0),
            make_bronze_row(None, 0),
        ],
    )
    expected = [
        ("AAA", date(2024, 1, 1), 6, 1, 2, 1, 2, 1, 2),
        ("AAA", date(2024, 1, 2), 1, 0, 0, 0, 1, 1, 1),
    ]
    assert_rows_equal(audits.layer_reconciliation(spark, folder), expected)


def test_redelivery_report_counts_versions_and_flags_delays_over_five_minutes(
    spark, folder
):
    at_threshold = [
        make_bronze_row("on", 0, None, lag_ms=lag) for lag in (0, 0, 300_000)
    ]
    over_threshold = [
        make_bronze_row("past", 0, lag_ms=0),
        make_bronze_row("past", 0, lag_ms=300_001, taker_side="BUY"),
    ]
    append_rows(
        folder,
        BRONZE_TRADES,
        [
            *at_threshold,
            *over_threshold,
            make_bronze_row("once", 0),
            make_bronze_row(None, 0),
            make_bronze_row(None, 0),
        ],
    )
    expected = [
        ("on", 3, 1, START_TIME_MS, START_TIME_MS + 300_000, False),
        ("past", 2, 2, START_TIME_MS, START_TIME_MS + 300_001, True),
    ]
    assert_rows_equal(audits.redelivery_report(spark, folder), expected)


def test_second_venue_orders_ids_numerically_and_preserves_decimal_precision(
    spark, folder
):
    def make_trade(trade_id, price, quantity, is_buyer_maker, symbol="AAA"):
        return (
            trade_id,
            symbol,
            Decimal(price),
            Decimal(quantity),
            None,
            None,
            START_TIME_MS,
            is_buyer_maker,
            START_TIME_MS,
        )

    venue_trades = [
        make_trade(9, "0.00000001", "0.00000001", False),
        *[make_trade(10, "102", "2.99999999", True)] * 2,
    ]
    append_rows(
        folder,
        SECOND_VENUE_TRADES,
        [
            *venue_trades,
            make_trade(11, "5", "1", None),
            make_trade(10, "7", "1", False, "BBB"),
        ],
    )
    append_rows(
        folder,
        BRONZE_TRADES,
        [
            make_bronze_row("in", 15 * MINUTES - 1),
            make_bronze_row("out", 15 * MINUTES, 1.0),
        ],
    )

    bars_df = venues.second_venue_bars(spark, folder).filter("symbol = 'AAA'")
    expected = map(
        Decimal,
        ("0.00000001", "102", "0.00000001", "2.99999999", "305.9999989800000001"),
    )
    assert_rows_equal(
        bars_df.select(
            "open_price", "close_price", "buy_volume", "sell_volume", "notional_usd"
        ),
        [tuple(expected)],
    )
    assert_rows_equal(
        venues.cross_venue_gap(spark, folder), [("AAA", time_at(0), 100, 102, 2, 75)]
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            seasonality.session_sentiment,
            [("Asia", 0.2, 810, 1), ("Europa", 1, 50, 0), ("Americas", 1, 10, 0)],
        ),
        (
            seasonality.session_volatility,
            [
                ("Asia", 30, 50, 10, 810),
                ("Europa", 0, 0, 0, 50),
                ("Americas", 0, 0, 0, 10),
            ],
        ),
        (
            seasonality.session_performance,
            [("Asia", -35 / 3, 810, 2), ("Europa", 0, 50, 1), ("Americas", 0, 10, 1)],
        ),
        (
            seasonality.hour_weekday_heatmap,
            [(7, 2, 810, 30), (8, 2, 50, 0), (16, 1, 10, 0)],
        ),
        (
            seasonality.intraday_seasonality,
            [(7, 405, 30, 2), (8, 50, 0, 1), (16, 10, 0, 1)],
        ),
        (
            seasonality.weekday_trend,
            [(1, "Domingo", 0, 10), (2, "Segunda", -125 / 3, 860)],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_seasonality_reports_split_at_session_and_day_boundaries(
    spark, folder, query, expected
):
    rows = [
        make_bronze_row("before the lookback", -0.001, 999.0),
        make_bronze_row("a", 7 * HOURS, 100.0),
        make_bronze_row("b", 8 * HOURS - 0.001, 110.0, is_block_trade=True),
        make_bronze_row("c", 8 * HOURS, 50.0),
        make_bronze_row("sunday", 6 * DAYS + 16 * HOURS, 10.0),
        make_bronze_row("d", 7 * DAYS + 7 * HOURS, 1800 / 7),
        make_bronze_row(
            "e", 7 * DAYS + 7 * HOURS + 1, 1200 / 7, taker_side="Sell", quantity=2.0
        ),
    ]
    append_rows(folder, BRONZE_TRADES, rows)
    assert_rows_equal(
        query(spark, folder, time_at(8 * DAYS - 1), days=7).drop("symbol"), expected
    )
