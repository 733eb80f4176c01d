from tests.compare import assert_rows_equal
from tests.rows import MINUTES, time_at, make_bronze_row, create_trades_df
from tickloom.clock import MINUTE
from tickloom.metrics.intraday import build_trade_view
from tickloom.operators.bars import get_closing_trades


def test_close_price_ranks_only_trades_at_latest_timestamp_per_bucket(spark):
    earlier_rows = [make_bronze_row(f"early-{second}", second) for second in range(50)]
    tied_rows = [
        make_bronze_row("9", 899, 1.0, cross_sequence=1),
        make_bronze_row("10", 899, 2.0, cross_sequence=1),
        make_bronze_row("99", 899),
    ]
    other_rows = [
        make_bronze_row("next", 15 * MINUTES, 3.0),
        make_bronze_row("other", 7, 4.0, symbol="BBB"),
    ]
    closing_trades_df = get_closing_trades(
        create_trades_df(spark, earlier_rows + tied_rows + other_rows), 15 * MINUTE
    )
    assert_rows_equal(
        closing_trades_df, create_trades_df(spark, tied_rows + other_rows)
    )
    close_prices_df = build_trade_view(closing_trades_df).series(
        "ts_15m", ["close_price"]
    )
    assert_rows_equal(
        close_prices_df,
        [
            ("AAA", time_at(0), 1),
            ("AAA", time_at(15 * MINUTES), 3),
            ("BBB", time_at(0), 4),
        ],
    )
