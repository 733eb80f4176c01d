"""Trades from the second exchange, with prices and quantities kept as exact decimals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tickloom.clock import MINUTE
from tickloom.functions.epoch import time_bucket, from_millis, is_valid_epoch_millis
from tickloom.functions.numeric import percent, percent_change
from tickloom.operators.versions import greatest_per_key

_TRADE_KEY = ["trade_id", "symbol"]
_VERSION_ORDER = ["trade_time", "ingested_at", "price", "quantity", "is_buyer_maker"]


def clean_venue_trades(raw_df: DataFrame) -> DataFrame:
    """Return each trade's latest version, if it has a positive price and quantity and a known side.

    Rows with an invalid trade time are dropped before deduplication.
    """
    valid_time_df = raw_df.filter(is_valid_epoch_millis("trade_time")).select(
        *_TRADE_KEY, *_VERSION_ORDER
    )
    latest_df = greatest_per_key(valid_time_df, _TRADE_KEY, _VERSION_ORDER)
    return latest_df.filter("price > 0 AND quantity > 0 AND is_buyer_maker IS NOT NULL")


def build_venue_bars(trades_df: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Build one decimal OHLCV bar per symbol and interval with trades. Buyer-maker trades count as taker sells."""
    ordered_price = struct("trade_time", "trade_id", "price")
    is_taker_sell = col("is_buyer_maker")
    quantity = col("quantity")
    window_start = time_bucket(from_millis("trade_time"), interval)
    return trades_df.groupBy("symbol", window_start.alias("window_start")).agg(
        F.min(ordered_price)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(ordered_price)["price"].alias("close_price"),
        F.sum(quantity).alias("volume"),
        F.sum(when(is_taker_sell, 0).otherwise(quantity)).alias("buy_volume"),
        F.sum(when(is_taker_sell, quantity).otherwise(0)).alias("sell_volume"),
        F.sum(col("price") * quantity).alias("notional_usd"),
        count("*").alias("trade_count"),
    )


def compare_venues(main_bars_df: DataFrame, second_bars_df: DataFrame) -> DataFrame:
    """Return the close price gap and the second exchange's volume share for buckets where both exchanges traded.

    `main_bars_df` has the main exchange's `close_price` and `volume`, at the same interval as `second_bars_df`.
    """
    second_df = second_bars_df.select(
        "symbol",
        col("window_start").alias("bucket_ts"),
        col("close_price").cast("double").alias("second_close"),
        col("volume").cast("double").alias("second_volume"),
    )
    joined_df = main_bars_df.join(second_df, ["symbol", "bucket_ts"])
    return joined_df.select(
        "symbol",
        "bucket_ts",
        "close_price",
        "second_close",
        percent_change(col("close_price"), col("second_close")).alias("gap_pct"),
        percent(col("second_volume"), col("volume") + col("second_volume")).alias(
            "second_share_pct"
        ),
    )
