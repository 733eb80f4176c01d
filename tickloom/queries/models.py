"""Run and backtest the built-in forecasting models on minute closes.

`days` is the length of the training window, and `width` is the nominal coverage of the prediction band.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.clock import DAY, MINUTE
from tickloom.forecasting.backtest import backtest_trend, walk_forward
from tickloom.forecasting.forecast import to_close_series, forecast
from tickloom.forecasting.models import DriftWalk, LinearTrend
from tickloom.forecasting.smoothing import fit_smoothing
from tickloom.metrics.accuracy import build_accuracy_view
from tickloom.metrics.forecast import horizon_order
from tickloom.plans.gold import DEFAULT_FORECAST
from tickloom.plans.lake import Lake
from tickloom.queries.defaults import AS_OF

_DAYS = DEFAULT_FORECAST.training_days
_HORIZON = DEFAULT_FORECAST.horizon
_WIDTH = DEFAULT_FORECAST.width


def training_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = _DAYS
) -> DataFrame:
    """Return the 14 days of minute closes used for model training."""
    return to_close_series(Lake(spark, data_dir).bars(as_of - days * DAY))


def forecast_linear_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = _DAYS,
    horizon: timedelta = _HORIZON,
    width: float = _WIDTH,
) -> DataFrame:
    """Forecast two hours ahead using a least-squares linear trend, with 95% prediction bands."""
    series = training_series(spark, data_dir, as_of, days)
    return forecast(series, as_of + horizon, LinearTrend(), width=width)


def forecast_random_walk(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = _DAYS,
    horizon: timedelta = DAY,
    width: float = _WIDTH,
) -> DataFrame:
    """Forecast one day ahead in 15-minute steps using a random walk with drift, with a widening 95% band."""
    series = training_series(spark, data_dir, as_of, days)
    return forecast(series, as_of + horizon, DriftWalk(), step=15 * MINUTE, width=width)


def forecast_exp_smoothing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = _DAYS
) -> DataFrame:
    """Return each symbol's best exponential smoothing factor, its error and the predicted next close."""
    return fit_smoothing(training_series(spark, data_dir, as_of, days))


def forecast_backtest(
    spark: SparkSession, data_dir: str, days: int = _DAYS, horizon: timedelta = _HORIZON
) -> DataFrame:
    """Backtest the two-hour trend forecast at each midnight cutoff against a naive last-close baseline."""
    return backtest_trend(to_close_series(Lake(spark, data_dir).bars()), days, horizon)


def forecast_walk_forward(
    spark: SparkSession,
    data_dir: str,
    days: int = _DAYS,
    width: float = _WIDTH,
    min_points: int = 30,
) -> DataFrame:
    """Return each minute close with the default model's prediction from the preceding midnight."""
    return walk_forward(
        to_close_series(Lake(spark, data_dir).bars()), days, min_points, width
    )


def forecast_calibration(
    spark: SparkSession, data_dir: str, days: int = _DAYS, width: float = _WIDTH
) -> DataFrame:
    """Return the default model's MAPE and empirical band coverage by horizon, to assess calibration."""
    predictions = forecast_walk_forward(spark, data_dir, days, width).withColumnRenamed(
        "cutoff_ts", "issued_at"
    )
    measures = ["points", "mape_pct", "coverage_pct"]
    return build_accuracy_view(predictions).query(
        ["horizon_bucket"], measures, order_by=[horizon_order()]
    )
