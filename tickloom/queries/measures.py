"""Publish the metric views, run ad hoc queries against them and evaluate all their measures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.clock import DAY
from tickloom.metrics import forecast, intraday, points, timeline
from tickloom.plans.lake import Lake
from tickloom.plans.publish import evaluate_measures, publish_views, smoke_test
from tickloom.plans.questions import Question, run_metric_query
from tickloom.queries.defaults import AS_OF, resolve_target_folder

# Check whether the forecast is less volatile than the preceding price history.
_HOURLY_MOVES_QUERY = Question(
    view="timeline",
    dimensions=("symbol", "data_kind"),
    where="price > 0",
    over=("ts_1h",),
    aggregates={
        "hours": ("count", "points"),
        "avg_range_pct": ("avg", "range_pct"),
        "max_range_pct": ("max", "range_pct"),
    },
    having="hours > 1",
    order_by=("symbol", "data_kind"),
)


def publish_metric_views(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish the intraday, forecast and timeline views, and run a smoke test on each."""
    return smoke_test(
        publish_views(
            Lake(spark, data_dir), resolve_target_folder(spark, target, "views"), as_of
        )
    )


def published_measures(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Publish the three views, and compute every measure per symbol using only the published SQL."""
    return evaluate_measures(
        publish_views(
            Lake(spark, data_dir), resolve_target_folder(spark, target, "views"), as_of
        )
    )


def metric_view_query(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    question: Question = _HOURLY_MOVES_QUERY,
) -> DataFrame:
    """Run an ad hoc query on any metric view; the default compares historical and forecast hourly ranges."""
    return run_metric_query(question, Lake(spark, data_dir), as_of)


def intraday_price_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, range and return measures at all seven intraday grains."""
    measures = [
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "mid_price",
        "vwap",
        "range_usd",
        "range_pct",
        "return_pct",
        "vwap_distance_pct",
    ]
    return (
        Lake(spark, data_dir)
        .intraday()
        .at_grains(intraday.GRAIN_MINUTES, ["symbol"], measures)
    )


def intraday_flow_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, taker flow and activity measures per day and market session."""
    measures = [
        "volume",
        "notional",
        "trades",
        "buy_volume",
        "sell_volume",
        "taker_imbalance",
        "buy_pressure_pct",
        "sell_pressure_pct",
        "block_trades",
        "block_share_pct",
        "avg_trade_size",
        "trades_per_minute",
        "liquidity_score",
    ]
    return (
        Lake(spark, data_dir)
        .market()
        .query(["symbol", "trade_date", "market_session"], measures)
    )


def intraday_candle_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the body, wicks, price efficiency and type of each 15-minute candle."""
    measures = [
        "body_pct",
        "upper_wick_pct",
        "lower_wick_pct",
        "price_efficiency",
        "candle_type",
    ]
    return Lake(spark, data_dir).market().series("ts_15m", measures)


def intraday_close_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily standard deviation, coefficient of variation and exact percentiles of minute closes."""
    measures = [
        points.COUNT.named("bar_count"),
        "close_stddev",
        "close_cv_pct",
        intraday.close_percentile("close_p05", 0.05),
        intraday.close_percentile("close_median", 0.5),
        intraday.close_percentile("close_p95", 0.95),
    ]
    return Lake(spark, data_dir).intraday().query(["symbol", "trade_date"], measures)


def filtered_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily notional for all minute bars, for rising bars and for bars with block trades."""
    measures = [
        "notional",
        intraday.notional_where("rising_notional", "close_price > open_price"),
        intraday.notional_where("block_minute_notional", "block_trade_count > 0"),
    ]
    return Lake(spark, data_dir).intraday().query(["symbol", "trade_date"], measures)


def trailing_24h_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour measures for each 15-minute period with trades."""
    measures = ["volume", "trades", "vwap", "high_price", "low_price", "return_pct"]
    return Lake(spark, data_dir).market().trailing("ts_15m", DAY, measures)


def forecast_level_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price level, direction and dispersion for each forecast run at three grains."""
    measures = [
        "forecast",
        "forecast_first",
        "forecast_last",
        "forecast_min",
        "forecast_max",
        "forecast_stddev",
        "change_usd",
        "change_pct",
        "trend",
        "points",
        "span_minutes",
        "span_hours",
    ]
    runs_view = forecast.build_forecast_runs_view(Lake(spark, data_dir).forecasts())
    return runs_view.at_grains(
        forecast.GRAIN_MINUTES, ["issued_at", "symbol"], measures
    )


def forecast_band_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uncertainty and risk measures per forecast run and calendar day."""
    measures = [
        "forecast",
        "lower_bound",
        "upper_bound",
        "band_width",
        "band_width_pct",
        "confidence_score",
        "upside_pct",
        "downside_pct",
        "risk_asymmetry",
    ]
    runs_view = forecast.build_forecast_runs_view(Lake(spark, data_dir).forecasts())
    return runs_view.query(["issued_at", "symbol", "forecast_date"], measures)


def timeline_price_measures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute price level, change, dispersion and momentum over combined history and forecast at three grains."""
    measures = [
        "price",
        "price_first",
        "price_last",
        "price_min",
        "price_max",
        "change_usd",
        "change_pct",
        "range_pct",
        "price_stddev",
        "price_cv_pct",
        "direction",
        "momentum",
        "points",
        "span_hours",
    ]
    return (
        Lake(spark, data_dir)
        .timeline(as_of)
        .at_grains(timeline.GRAIN_MINUTES, ["symbol"], measures)
    )


def timeline_band_measures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return prediction band availability, bounds and width for each day of the timeline."""
    measures = [
        "points",
        "lower_bound",
        "upper_bound",
        "band_width",
        "band_width_pct",
        "has_band",
    ]
    return (
        Lake(spark, data_dir).timeline(as_of).query(["symbol", "point_date"], measures)
    )
