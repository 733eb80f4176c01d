"""Test that evaluating all alerts fully decodes bronze only once and reuses shared computations."""

from tests.compare import assert_rows_equal
from tests.reads import get_cached_rdd_ids, with_row_counter
from tests.rows import (
    HOURS,
    MINUTES,
    time_at,
    make_bronze_row,
    create_df,
    append_rows,
    create_trades_df,
)
from tickloom.plans.lake import Lake
from tickloom.plans.notices import publish_alert_notices
from tickloom.queries import alerts, get_all_queries
from tickloom.sources.inputs import BRONZE_TRADES, HOSTED_FORECASTS
from tickloom.sources.table import cached


def test_scheduled_alerts_scan_bronze_once_for_ids_once_in_full_and_release_cache(
    spark, folder, monkeypatch
):
    rows = [make_bronze_row("a", 0), make_bronze_row("a", 1), make_bronze_row("b", 2)]
    append_rows(folder, BRONZE_TRADES, rows)
    append_rows(folder, HOSTED_FORECASTS, [])
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Lake.read
    cached_ids_before = get_cached_rdd_ids(spark)
    monkeypatch.setattr(
        Lake,
        "read",
        lambda lake, table: with_row_counter(original_read(lake, table), rows_read),
    )

    notices_df = alerts.scheduled_alerts(spark, folder, time_at(60), cuts=[])
    assert_rows_equal(
        notices_df, [(1, "alert_extreme_imbalance", "AAA", time_at(0), "raised")]
    )
    assert rows_read.value == 2 * len(rows)
    assert get_cached_rdd_ids(spark) <= cached_ids_before


def test_six_alerts_scan_trades_five_times(spark, folder):
    rows_read = spark.sparkContext.accumulator(0)
    forecasts_df = create_df(
        spark, HOSTED_FORECASTS, [(time_at(0), "AAA", 2.0, 1.0, 3.0, time_at(-1))]
    )
    with cached(
        create_trades_df(spark, [make_bronze_row("a", 0, lag_ms=9000)])
    ) as trades_df:
        notices_df = publish_alert_notices(
            with_row_counter(trades_df, rows_read),
            forecasts_df,
            folder,
            time_at(60),
            reread=True,
        )
    assert (notices_df.count(), rows_read.value) == (3, 5)


def test_scheduled_alerts_match_individual_queries_on_edge_case_rows(spark, folder):
    def make_trade_history(symbol):
        overrides = {"symbol": symbol, "is_block_trade": True, "lag_ms": 9000}
        block_trades = [
            make_bronze_row(f"{symbol}-{n}", HOURS + n * 15 * MINUTES, **overrides)
            for n in range(3)
        ]
        return [
            make_bronze_row(f"{symbol}-first", 0, symbol=symbol),
            *block_trades,
            *block_trades,
        ]

    voided_rows = [
        make_bronze_row("voided", HOURS + 5, 2.0),
        make_bronze_row("voided", HOURS + 6, None),
    ]
    invalid_rows = [
        make_bronze_row(None, 7),
        make_bronze_row("no side", 8, taker_side=None),
        make_bronze_row("absurd", 9, trade_time=2**62),
    ]
    append_rows(
        folder,
        BRONZE_TRADES,
        [
            *make_trade_history("AAA"),
            *make_trade_history(None),
            *voided_rows,
            *invalid_rows,
        ],
    )
    append_rows(
        folder,
        HOSTED_FORECASTS,
        [
            (time_at(HOURS), symbol, 2.0, 1.0, 3.0, time_at(0))
            for symbol in ("AAA", None)
        ],
    )

    notices_df = alerts.scheduled_alerts(spark, folder, cuts=[])
    for name, query in get_all_queries().items():
        if name.startswith("alert_"):
            expected_df = (
                query(spark, folder)
                .withColumnRenamed("stale_from", "bucket_ts")
                .select("symbol", "bucket_ts")
            )
            assert_rows_equal(
                notices_df.filter(notices_df.alert_name == name).select(
                    "symbol", "alert_ts"
                ),
                expected_df,
            )
    assert notices_df.select("alert_name").distinct().count() == 6
