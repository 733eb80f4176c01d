"""Dashboard datasets and executive KPI cards, per symbol.

A lookback window includes the buckets that start within it and has no upper bound.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, max_by, min_by

from tickloom.clock import DAY, HOUR, ceil_to
from tickloom.functions.numeric import percent_change
from tickloom.metrics.forecast import summarize_next_hour
from tickloom.metrics.timeline import HISTORY_SPAN
from tickloom.plans import dashboard
from tickloom.plans.dashboard import QUARTER_HOUR
from tickloom.plans.lake import Lake
from tickloom.queries.defaults import AS_OF, resolve_target_folder


def kpis_24h(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute KPIs for the last 24 hours: price, return, notional, buy/sell pressure and trade count."""
    return dashboard.build_kpi_summary(Lake(spark, data_dir).market(as_of - DAY), as_of)


def price_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the main chart data: seven days of 15-minute closes, then the current forecast and its band."""
    lake = Lake(spark, data_dir)
    return dashboard.build_price_chart(
        lake.market(as_of - HISTORY_SPAN), lake.forecast(), as_of
    )


def buy_sell_flow(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return 15-minute buy and sell volume over the last 24 hours for the mirrored flow chart."""
    return dashboard.build_flow_chart(Lake(spark, data_dir).market(as_of - DAY), as_of)


def rolling_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    longest: timedelta = DAY,
) -> DataFrame:
    """Return volume and price change, from minimum open to maximum close, for each rolling period.

    Periods are capped at `longest` because the dashboard shows at most one day. Increase it for longer periods.
    """
    return _build_rolling_table(
        Lake(spark, data_dir), as_of, longest, first_and_last=False
    )


def rolling_summary_first_last(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    longest: timedelta = DAY,
) -> DataFrame:
    """Summarize rolling periods, capped at `longest`, from first open to last close to avoid upward bias."""
    return _build_rolling_table(
        Lake(spark, data_dir), as_of, longest, first_and_last=True
    )


def _build_rolling_table(
    lake: Lake, as_of: datetime, longest: timedelta, first_and_last: bool
) -> DataFrame:
    lookbacks = dashboard.cap_lookbacks(lake.lookbacks(), longest)
    return dashboard.build_rolling_table(
        lake.market(as_of - longest), lookbacks, as_of, first_and_last
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    target: str | None = None,
    longest: timedelta = DAY,
) -> DataFrame:
    """Write the four dashboard datasets, and check that every widget has data for each symbol."""
    folder = resolve_target_folder(spark, target, "dashboard")
    return dashboard.refresh_dashboard(Lake(spark, data_dir), folder, as_of, longest)


def kpi_cards_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 24-hour KPI cards: price change, notional, trade count, mean 15-minute range and block trades."""
    market = Lake(spark, data_dir).market(ceil_to(as_of - DAY, QUARTER_HOUR))
    measures = [
        "open_price",
        "close_price",
        "notional",
        "trades",
        "range_pct",
        "block_trades",
    ]
    bars_15m = market.series("ts_15m", measures)
    change_pct = percent_change(
        min_by("open_price", "bucket_ts"), max_by("close_price", "bucket_ts")
    )
    return bars_15m.groupBy("symbol").agg(
        change_pct.alias("change_pct"),
        F.sum("notional").alias("notional"),
        F.sum("trades").alias("trades"),
        avg("range_pct").alias("avg_range_pct"),
        F.sum("block_trades").alias("block_trades"),
    )


def kpi_cards_1h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the one-hour KPI cards: current price and taker sentiment (-1 to 1)."""
    market = Lake(spark, data_dir).market(ceil_to(as_of - HOUR, QUARTER_HOUR))
    cards = market.query(["symbol"], ["close_price", "taker_imbalance"])
    return cards.toDF("symbol", "current_price", "sentiment")


def kpi_forecast_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI card for the current forecast's first hour: mean price and relative band width."""
    return summarize_next_hour(Lake(spark, data_dir).forecast())


def trailing_window_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: int = 1
) -> DataFrame:
    """Aggregate the hourly buckets that start within the last `hours` into one candle per symbol."""
    market = Lake(spark, data_dir).market(ceil_to(as_of - hours * HOUR, HOUR))
    measures = ["open_price", "close_price", "return_pct", "volume", "candle_type"]
    return market.query(["symbol"], measures).select(
        "symbol", lit(f"{hours}h").alias("janela"), *measures
    )
