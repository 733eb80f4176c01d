"""Seasonality by market session, hour of day and weekday, per symbol.

Means are unweighted and exclude periods without trades. The lookback window starts at midnight `days` days
before `as_of`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tickloom.clock import get_lookback_start
from tickloom.functions.epoch import weekday_name
from tickloom.metrics.intraday import (
    HOUR_OF_DAY,
    WEEKDAY,
    trade_value_percentiles,
    build_trade_view,
)
from tickloom.plans.lake import Lake
from tickloom.queries.defaults import AS_OF


def session_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Compute taker sentiment, notional and block trade count per market session, highest notional first."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    measures = ["taker_imbalance", "notional", "block_trades"]
    sort_keys = ["symbol", desc("notional"), "market_session"]
    return market.query(["symbol", "market_session"], measures, order_by=sort_keys)


def session_volatility(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compute mean, maximum and minimum hourly price range per market session, most volatile first."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    aggregates = {
        "avg_range_pct": ("avg", "range_pct"),
        "max_range_pct": ("max", "range_pct"),
        "min_range_pct": ("min", "range_pct"),
        "notional": ("sum", "notional"),
    }
    session_stats = market.rollup(["symbol", "market_session"], ["ts_1h"], aggregates)
    return session_stats.orderBy("symbol", desc("avg_range_pct"), "market_session")


def session_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compute mean hourly return and total notional per market session."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    aggregates = {
        "avg_return_pct": ("avg", "return_pct"),
        "notional": ("sum", "notional"),
        "periods": ("count", "notional"),
    }
    return market.rollup(["symbol", "market_session"], ["ts_1h"], aggregates)


def hour_weekday_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compute total notional and mean hourly price range by hour of day and weekday."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    aggregates = {
        "notional": ("sum", "notional"),
        "avg_range_pct": ("avg", "range_pct"),
    }
    return market.rollup(["symbol", HOUR_OF_DAY, WEEKDAY], ["ts_1h"], aggregates)


def intraday_seasonality(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compute mean notional, price range and trade count by hour of day."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    aggregates = {
        f"avg_{measure}": ("avg", measure)
        for measure in ("notional", "range_pct", "trades")
    }
    return market.rollup(["symbol", HOUR_OF_DAY], ["ts_1h"], aggregates)


def weekday_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 90
) -> DataFrame:
    """Compute mean daily return and total notional per weekday, starting with Sunday."""
    market = Lake(spark, data_dir).market(get_lookback_start(as_of, days))
    aggregates = {
        "avg_return_pct": ("avg", "return_pct"),
        "notional": ("sum", "notional"),
    }
    weekday_stats = market.rollup(["symbol", WEEKDAY], ["trade_date"], aggregates)
    weekday_name_col = weekday_name(col("weekday_no")).alias("weekday_name")
    return weekday_stats.select(
        "symbol", "weekday_no", weekday_name_col, *aggregates
    ).orderBy("symbol", "weekday_no")


def trade_value_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of trade value per session, for setting large-trade thresholds."""
    trade_view = build_trade_view(Lake(spark, data_dir).trades())
    return trade_view.query(
        ["symbol", "market_session"], ["trades", *trade_value_percentiles((50, 90, 99))]
    )
