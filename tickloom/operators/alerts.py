"""Alert conditions. Each function returns one row per alert, or an empty DataFrame if none is triggered.

`periods` inputs have one row per `symbol` and `bucket_ts`, as returned by `MetricView.series`.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    struct,
    try_divide,
    unix_millis,
    when,
)

from tickloom.clock import HOUR, MILLISECOND
from tickloom.functions.epoch import time_bucket, timestamp_literal, period_index
from tickloom.operators.percentiles import exact_percentile
from tickloom.operators.trades import lag_ms
from tickloom.operators.windows import with_trailing_window, with_next_time
from tickloom.sources.table import Materializer, unkept

# Size of the time blocks used for gap detection, as a multiple of the gap threshold.
_PERIODS_PER_BLOCK = 2000


def detect_band_breaches(periods: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return periods whose `close_price` is outside the band of the latest forecast issued before they began."""
    latest_bands = (
        forecasts.filter(
            "issued_at < ds AND y_forecast > 0 AND y_lower IS NOT NULL AND y_upper IS NOT NULL"
        )
        .groupBy("symbol", col("ds").alias("bucket_ts"))
        .agg(
            F.max("issued_at").alias("issued_at"),
            max_by("y_lower", "issued_at").alias("y_lower"),
            max_by("y_upper", "issued_at").alias("y_upper"),
        )
    )
    close = col("close_price")
    breach = when(close > col("y_upper"), "above").when(close < col("y_lower"), "below")
    periods_with_bands = periods.join(latest_bands, ["symbol", "bucket_ts"])
    return periods_with_bands.withColumn("breach", breach).filter("breach IS NOT NULL")


def detect_volume_spikes(
    periods: DataFrame, factor: float, lookback: timedelta
) -> DataFrame:
    """Return periods whose `volume` exceeds `factor` times the mean of non-empty periods in the prior `lookback`."""
    periods_with_baseline = with_trailing_window(
        periods,
        ["symbol"],
        "bucket_ts",
        lookback,
        lambda window: {"mean_volume": avg("volume").over(window)},
        include_current=False,
    )
    spikes = periods_with_baseline.filter(col("volume") > factor * col("mean_volume"))
    return spikes.withColumn("volume_ratio", try_divide("volume", "mean_volume"))


def detect_taker_imbalances(periods: DataFrame, threshold: float) -> DataFrame:
    """Return periods whose absolute `taker_imbalance` exceeds `threshold`, with the dominant `side`."""
    imbalance = col("taker_imbalance")
    side = when(imbalance > threshold, "BUY").when(imbalance < -threshold, "SELL")
    return periods.withColumn("side", side).filter("side IS NOT NULL")


def detect_block_trade_clusters(trades: DataFrame, threshold: int) -> DataFrame:
    """Return hours in which a symbol has more than `threshold` block trades.

    Each row includes the largest block trade by notional, with ties broken by the highest `trade_id`.
    """
    largest_trade = F.max(struct("notional_usd", "trade_id"))
    return (
        trades.filter("is_block_trade")
        .groupBy("symbol", time_bucket("trade_ts", HOUR).alias("bucket_ts"))
        .agg(
            count("*").alias("block_trades"),
            F.sum("notional_usd").alias("block_notional"),
            largest_trade["trade_id"].alias("largest_trade_id"),
            largest_trade["notional_usd"].alias("largest_notional"),
        )
        .filter(col("block_trades") > threshold)
    )


def detect_trade_gaps(
    trades: DataFrame, as_of: datetime, threshold: timedelta
) -> DataFrame:
    """Return each symbol's trading gaps longer than `threshold`, up to `as_of`; the last may be ongoing.

    Such a gap cannot fit inside a bucket of width `threshold`, so trades are pre-aggregated to the first and last
    timestamp per bucket.
    """
    as_of_ts = timestamp_literal(as_of)
    periods = (
        trades.filter(col("trade_ts") <= as_of_ts)
        .groupBy("symbol", period_index("trade_ts", threshold).alias("period"))
        .agg(F.min("trade_ts").alias("first_ts"), F.max("trade_ts").alias("stale_from"))
    )
    gap_end = coalesce("next_ts", as_of_ts)
    return (
        with_next_time(
            periods, ["symbol"], "first_ts", "next_ts", threshold * _PERIODS_PER_BLOCK
        )
        .select(
            "symbol",
            "stale_from",
            gap_end.alias("stale_until"),
            (unix_millis(gap_end) - unix_millis("stale_from")).alias("gap_ms"),
            col("next_ts").isNull().alias("ongoing"),
        )
        .filter(col("gap_ms") > threshold // MILLISECOND)
    )


def detect_high_lag_hours(
    trades: DataFrame, threshold: timedelta, percent: int, keep: Materializer = unkept
) -> DataFrame:
    """Return ingestion hours in which a symbol's exact `percent`-th percentile of lag exceeds `threshold`.

    Only the count of lags within the threshold matters, so they are clamped to a single value. The percentile
    calculation reads the counts twice, so they are passed to `keep` for materialization.
    """
    threshold_ms = threshold // MILLISECOND
    group_keys = ["symbol", "bucket_ts"]
    lag_counts = (
        trades.withColumn("bucket_ts", time_bucket("ingested_ts", HOUR))
        .groupBy(*group_keys, greatest(lag_ms(), lit(threshold_ms)).alias("value"))
        .agg(count("*").alias("occurrences"))
    )
    return (
        exact_percentile(keep(lag_counts), group_keys, percent)
        .filter(col("percentile") > threshold_ms)
        .withColumnsRenamed(
            {
                "total": "trades",
                "percentile": f"p{percent}_lag_ms",
                "greatest": "max_lag_ms",
            }
        )
    )
