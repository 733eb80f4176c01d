"""OHLCV bars aggregated from cleaned trades."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds, unix_seconds, xxhash64

from tickloom.clock import MINUTE
from tickloom.functions.epoch import time_bucket, period_index
from tickloom.operators.lookup import split_by_hashes
from tickloom.operators.trades import EXECUTION_ORDER

# Bar schema. Each bar covers [window_start, window_end).
BAR_TYPES = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "symbol": "string",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "vwap": "double",
    "volume": "double",
    "notional_usd": "double",
    "trade_count": "bigint",
    "buy_volume": "double",
    "sell_volume": "double",
    "taker_imbalance": "double",
    "block_trade_count": "bigint",
}
BAR_KEY = ["symbol", "window_start"]

_BOUGHT = "if(side = 'BUY', quantity, 0)"
_SOLD = "if(side = 'SELL', quantity, 0)"


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute a bar from trades, for both batch and streaming queries."""
    agg_exprs = (
        f"min(struct({EXECUTION_ORDER}, price)).price AS open_price",
        "max(price) AS high_price",
        "min(price) AS low_price",
        f"max(struct({EXECUTION_ORDER}, price)).price AS close_price",
        "try_divide(sum(notional_usd), sum(quantity)) AS vwap",
        "sum(quantity) AS volume",
        "sum(notional_usd) AS notional_usd",
        "count(*) AS trade_count",
        f"sum({_BOUGHT}) AS buy_volume",
        f"sum({_SOLD}) AS sell_volume",
        f"try_divide(sum({_BOUGHT}) - sum({_SOLD}), sum(quantity)) AS taker_imbalance",
        "count_if(is_block_trade) AS block_trade_count",
    )
    return [F.expr(expr) for expr in agg_exprs]


def build_bars(trades: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Aggregate trades into one bar per symbol and non-empty, epoch-aligned period."""
    bars = trades.groupBy(
        time_bucket("trade_ts", width).alias("window_start"), "symbol"
    ).agg(*bar_aggregates())
    return with_window_end(bars, width).selectExpr(*BAR_TYPES)


def with_window_end(bars: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Add `window_end`, the exclusive end timestamp of each bar."""
    end_seconds = unix_seconds("window_start") + int(width.total_seconds())
    return bars.withColumn("window_end", timestamp_seconds(end_seconds))


def get_closing_trades(
    trades: DataFrame, width: timedelta, ends: DataFrame | None = None
) -> DataFrame:
    """Return the trades at the last trade time per symbol and period, possibly with a few false positives.

    This subset yields the same close prices as the full input, so the other trades need not be sorted by
    `EXECUTION_ORDER`. To save a scan, pass each period's precomputed `symbol` and last `trade_time_ms` as `ends`.
    """
    if ends is None:
        ends = trades.groupBy("symbol", period_index("trade_ts", width)).agg(
            F.max("trade_time_ms").alias("trade_time_ms")
        )
    key_hash = xxhash64("symbol", "trade_time_ms")
    return split_by_hashes(trades, key_hash, ends.select(key_hash.alias("hash")))[0]


def build_single_trade_bars(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade bar, with `row_order` as the sort key.

    Rolling these up gives the same prices and totals as rolling up minute bars, with one fewer shuffle.
    """
    return trades.selectExpr(
        "symbol",
        "trade_ts AS window_start",
        f"struct({EXECUTION_ORDER}) AS row_order",
        *(f"price AS {prefix}_price" for prefix in ("open", "high", "low", "close")),
        "quantity AS volume",
        "notional_usd",
        "1 AS trade_count",
        f"{_BOUGHT} AS buy_volume",
        f"{_SOLD} AS sell_volume",
        "int(is_block_trade) AS block_trade_count",
    )
