"""Reports on the current forecast run and the accuracy of past runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.metrics.accuracy import ACCURACY
from tickloom.metrics.forecast import summarize_direction, horizon_order
from tickloom.plans.lake import Lake
from tickloom.queries.defaults import AS_OF


def timeline_source(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Combine seven days of minute closes and the current forecast into one timeline, labeled by data kind."""
    return Lake(spark, data_dir).timeline(as_of).rows.drop("row_order")


def history_and_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the hourly mean price as two series, actual and forecast."""
    keys = ["symbol", "ts_1h", "data_kind"]
    hourly_prices = (
        Lake(spark, data_dir).timeline(as_of).query(keys, ["price"], order_by=keys)
    )
    return hourly_prices.withColumnRenamed("ts_1h", "bucket_ts")


def forecast_cone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast and its prediction band per hour."""
    hourly_forecast = (
        Lake(spark, data_dir)
        .forecast()
        .series("ts_1h", ["forecast", "lower_bound", "upper_bound"])
    )
    return hourly_forecast.orderBy("symbol", "bucket_ts")


def forecast_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast's hourly band width in USD."""
    hourly_forecast = (
        Lake(spark, data_dir).forecast().series("ts_1h", ["band_width", "forecast"])
    )
    return hourly_forecast.orderBy("symbol", "bucket_ts")


def uncertainty_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast's mean and maximum relative band width by horizon, shortest horizon first."""
    aggregates = {
        "avg_width_pct": ("avg", "band_width_pct"),
        "max_width_pct": ("max", "band_width_pct"),
    }
    band_widths = (
        Lake(spark, data_dir)
        .forecast()
        .rollup(["symbol", "horizon_bucket"], ["ts"], aggregates)
    )
    return band_widths.orderBy("symbol", horizon_order())


def forecast_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast's price change and trend: up (ALTA), down (BAIXA) or sideways (LATERAL)."""
    return summarize_direction(Lake(spark, data_dir).forecast())


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all past forecasts against actual prices: error, bias and band coverage by horizon."""
    return (
        Lake(spark, data_dir)
        .accuracy()
        .query(["symbol", "horizon_bucket"], ACCURACY.measures)
    )


def forecast_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAPE and band coverage per past run across all symbols, to detect model degradation."""
    accuracy = Lake(spark, data_dir).accuracy()
    return accuracy.query(
        ["issued_at"], ["points", "mape_pct", "coverage_pct"], order_by=["issued_at"]
    )
