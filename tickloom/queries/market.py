"""Time series of price, volume and taker flow per symbol.

The lookback window starts at midnight `days` days before `as_of` and has no upper bound.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.clock import get_lookback_start
from tickloom.metrics.fields import Measure
from tickloom.metrics.intraday import trades_per_minute
from tickloom.metrics.view import MetricView
from tickloom.plans.lake import Lake
from tickloom.queries.defaults import AS_OF

_CHART_ORDER = ("symbol", "bucket_ts")


def _build_chart(market: MetricView, grain: str, *measures: str | Measure) -> DataFrame:
    return market.series(grain, measures).orderBy(*_CHART_ORDER)


def candlesticks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return four-hour OHLC candles."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(
        market, "ts_4h", "open_price", "high_price", "low_price", "close_price"
    )


def price_vs_vwap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 3
) -> DataFrame:
    """Compare each hour's close with its VWAP to identify overbought and oversold hours."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    hourly_prices = _build_chart(
        market, "ts_1h", "close_price", "vwap", "vwap_distance_pct"
    )
    return hourly_prices.withColumnRenamed("vwap_distance_pct", "gap_pct")


def period_returns(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Compute the open-to-close return of each four-hour period."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(market, "ts_4h", "return_pct")


def price_bands(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 3
) -> DataFrame:
    """Return the hourly high, low and VWAP."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(market, "ts_1h", "high_price", "low_price", "vwap")


def range_volatility(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return the price range of each four-hour period, as a percentage and in USD."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(market, "ts_4h", "range_pct", "range_usd")


def volume_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 1
) -> DataFrame:
    """Return hourly buy, sell and total volume."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(market, "ts_1h", "buy_volume", "sell_volume", "volume")


def notional_volume(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return hourly notional volume in USD."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(market, "ts_1h", "notional")


def trade_size(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return hourly mean trade size and trade count; large sizes may indicate institutional activity."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(market, "ts_1h", "avg_trade_size", "trades")


def trade_frequency(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 3,
    minutes: int = 15,
) -> DataFrame:
    """Return hourly trade count and the dashboard's rate (count / 15); `minutes=60` gives the true rate."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(market, "ts_1h", trades_per_minute(minutes), "trades")


def volume_vs_volatility(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Return hourly notional and price range for a scatter plot."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return market.series("ts_1h", ["notional", "range_pct"])


def taker_imbalance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 1
) -> DataFrame:
    """Return the taker buy/sell imbalance (-1 to 1) per 15-minute period."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(market, "ts_15m", "taker_imbalance")


def cumulative_delta(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return the running total of hourly buy minus sell volume."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    hourly_volume = market.series("ts_1h", ["buy_volume", "sell_volume"])
    # Each window partition has one row per hour of the lookback, regardless of the symbol's trade count.
    cumulative_window = Window.partitionBy("symbol").orderBy("bucket_ts")
    delta = F.sum(col("buy_volume") - col("sell_volume")).over(cumulative_window)
    return hourly_volume.select(*_CHART_ORDER, delta.alias("cumulative_delta")).orderBy(
        *_CHART_ORDER
    )


def block_trade_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return hours with block trades, along with each hour's notional and close."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    return _build_chart(
        market, "ts_1h", "block_trades", "notional", "close_price"
    ).filter("block_trades > 0")


def whale_watch(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return hours with block trades, along with each hour's notional, close and taker imbalance."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    hourly_activity = _build_chart(
        market, "ts_1h", "block_trades", "notional", "close_price", "taker_imbalance"
    )
    return hourly_activity.filter("block_trades > 0")
