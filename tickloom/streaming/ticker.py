"""Streaming job that maintains a table of the latest valid trade per symbol."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.epoch import from_millis, timestamp_literal
from tickloom.operators.trades import TRADE_TYPES, lag_ms, get_valid_deliveries
from tickloom.operators.versions import greatest_per_key
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.sinks import MergeSink
from tickloom.sources.table import Table
from tickloom.streaming.latest import SYMBOL_LAYOUT, upsert_latest
from tickloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_checkpoint_path,
    run_batches,
)

_RECENCY_ORDER = (
    "trade_time_ms",
    "cross_sequence",
    "trade_id",
    "ingested_at_ms",
    "price",
)
TICKER = Table(
    "ticker", {column: TRADE_TYPES[column] for column in ("symbol", *_RECENCY_ORDER)}
)


def update_ticker(
    spark: SparkSession, bronze_path: str, target: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest valid trade per symbol into the ticker table in `target` and return the table.

    Rows are evaluated independently: a late-arriving older trade does not overwrite a newer one,
    and an invalid version does not retract a stored trade.
    """
    sink = MergeSink(spark, TICKER, target, SYMBOL_LAYOUT)
    trades_df = get_valid_deliveries(
        BRONZE_TRADES.read_stream(spark, bronze_path, pace.batch_files)
    )
    upsert_batch = partial(
        upsert_latest, sink, lambda df: greatest_per_key(df, ["symbol"], _RECENCY_ORDER)
    )
    run_batches(
        trades_df.select(TICKER.columns),
        upsert_batch,
        get_checkpoint_path(target, TICKER.name),
        pace,
    )
    return sink.read()


def ticker_report(
    ticker_df: DataFrame, as_of: datetime, stale_after: timedelta
) -> DataFrame:
    """Return each symbol's latest trade, flagged as stale if it occurred more than `stale_after` before `as_of`."""
    traded_at = from_millis("trade_time_ms")
    return ticker_df.select(
        "symbol",
        col("trade_id").alias("last_trade_id"),
        col("price").alias("last_price"),
        traded_at.alias("last_trade_ts"),
        lag_ms().alias("lag_ms"),
        (traded_at < timestamp_literal(as_of - stale_after)).alias("is_stale"),
    )
