"""Forecasting models, fitted by distributed aggregation so that no series is ever collected in one place.

Models take points (`x`, `y`), where `x` is in minutes and is unique within a series. Gaps are allowed.
"""

import sys
from collections.abc import Callable, Sequence
from statistics import NormalDist
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440


class Prediction(NamedTuple):
    """A point forecast and the bounds of its prediction interval."""

    y_forecast: Column
    y_lower: Column
    y_upper: Column

    @property
    def columns(self) -> list[Column]:
        return [column.alias(name) for name, column in self._asdict().items()]


class ForecastModel(Protocol):
    """The model interface required by `forecast`."""

    def fit(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per series with `points`, `last_x` and any columns that `predict` needs."""

    def predict(self, x: Column, z: float) -> Prediction:
        """Predict the value at `x` from a row returned by `fit`, with bounds at `z` standard errors."""


def z_score(width: float) -> float:
    """Return the two-sided standard normal critical value for the confidence level `width`."""
    if not 0 < width < 1:
        raise ValueError(f"the interval width must lie between 0 and 1, not {width}")
    return NormalDist().inv_cdf((1 + width) / 2)


class LinearTrend:
    """A least-squares linear trend. Its intervals assume independent errors, so they are too narrow for prices."""

    def fit(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        has_variance = F.max("y") > F.min("y")
        return points.groupBy(*keys).agg(
            count("*").alias("points"),
            F.max("x").alias("last_x"),
            avg("x").alias("mean_x"),
            regr_sxx("y", "x").alias("sxx"),
            # Summing equal floats can introduce rounding error; a constant series must stay constant.
            when(has_variance, avg("y")).otherwise(F.min("y")).alias("mean_y"),
            when(has_variance, regr_sxy("y", "x")).otherwise(0.0).alias("sxy"),
            when(has_variance, regr_syy("y", "x")).otherwise(0.0).alias("syy"),
        )

    def predict(self, x: Column, z: float) -> Prediction:
        points = col("points")
        sxx = col("sxx")
        sxy = col("sxy")
        offset = x - col("mean_x")
        y_forecast = col("mean_y") + sxy / sxx * offset
        variance = greatest(col("syy") - sxy * sxy / sxx, lit(0.0)) / (points - 2)
        margin = z * sqrt(variance * (1 + 1 / points + offset * offset / sxx))
        return Prediction(y_forecast, y_forecast - margin, y_forecast + margin)


def _points_to_segments(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each point to a segment: a run of points summarised by its endpoints and sum of squared increments."""
    endpoint_exprs = (
        f"{axis} AS {end}_{axis}" for end in ("first", "last") for axis in "xy"
    )
    return points.selectExpr(*keys, "1L AS points", *endpoint_exprs, "0D AS squares")


def _aggregate_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one segment per group, excluding the increments between adjacent segments."""
    return segments.groupBy(*keys).agg(
        F.sum("points").alias("points"),
        F.min("first_x").alias("first_x"),
        min_by("first_y", "first_x").alias("first_y"),
        F.max("last_x").alias("last_x"),
        max_by("last_y", "last_x").alias("last_y"),
        F.sum("squares").alias("squares"),
    )


def _merge_adjacent_segments(
    segments: DataFrame,
    keys: Sequence[str],
    square_fn: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Merge to one segment per group, adding `square_fn(from_y, to_y, minutes)` between adjacent segments."""
    window = Window.partitionBy(*keys).orderBy("first_x")
    minutes = col("first_x") - lag("last_x").over(window)
    squared_step = square_fn(lag("last_y").over(window), col("first_y"), minutes)
    return _aggregate_segments(
        segments.withColumn(
            "squares", col("squares") + coalesce(squared_step, lit(0.0))
        ),
        keys,
    )


class DriftWalk:
    """A random walk with drift estimated from the first and last points."""

    def fit(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        segments = _points_to_segments(points, keys).withColumn(
            "day", floor(col("first_x") / MINUTES_PER_DAY)
        )
        return _merge_adjacent_segments(
            _merge_adjacent_segments(segments, [*keys, "day"], self._square),
            keys,
            self._square,
        )

    def predict(self, x: Column, z: float) -> Prediction:
        duration = col("last_x") - col("first_x")
        horizon = x - col("last_x")
        drift = (col("last_y") - col("first_y")) / duration
        # Expanded form of the sum of (dy - drift * dx)^2 / dx over all steps.
        sse = greatest(col("squares") - drift * drift * duration, lit(0.0))
        margin = z * sqrt(
            sse / (col("points") - 2) * (horizon + horizon * horizon / duration)
        )
        y_forecast = col("last_y") + drift * horizon
        return Prediction(y_forecast, y_forecast - margin, y_forecast + margin)

    @staticmethod
    def _square(from_y: Column, to_y: Column, minutes: Column) -> Column:
        return (to_y - from_y) ** 2 / minutes


class GeometricWalk:
    """A random walk in log price with drift shrinkage. Prices must be positive.

    The prediction interval grows with the realised variance per minute, sampled at the first and last point of each
    hour. Finer sampling mostly measures bid-ask bounce, which does not accumulate over time.

    Most historical drift is noise, so it is shrunk according to its significance, with a weight of 0.5 at two standard
    errors. It is also damped, so that the forecast never moves further than the training series did.
    """

    _HALF_TRUSTED_AT = 2

    def fit(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        segments = _points_to_segments(points, keys).withColumn(
            "hour", floor(col("first_x") / MINUTES_PER_HOUR)
        )
        squared_return = self._square(
            col("first_y"), col("last_y"), col("last_x") - col("first_x")
        )
        return self.combine(
            _aggregate_segments(segments, [*keys, "hour"]).withColumn(
                "squares", squared_return
            ),
            keys,
        )

    def combine(self, fits: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Combine the fits of consecutive segments into one fit per series."""
        return _merge_adjacent_segments(fits, keys, self._square)

    def predict(self, x: Column, z: float) -> Prediction:
        duration = col("last_x") - col("first_x")
        horizon = x - col("last_x")
        log_return = log("last_y") - log("first_y")
        squares = col("squares")
        max_float = lit(sys.float_info.max)
        drift_weight = coalesce(
            try_divide(
                log_return**2, log_return**2 + self._HALF_TRUSTED_AT**2 * squares
            ),
            lit(0.0),
        )
        price = least(
            col("last_y")
            * exp(drift_weight * log_return * horizon / (duration + horizon)),
            max_float,
        )
        factor = exp(z * sqrt(squares * horizon / duration))
        return Prediction(price, price / factor, least(price * factor, max_float))

    @staticmethod
    def _square(from_y: Column, to_y: Column, minutes: Column) -> Column:
        return (log(to_y) - log(from_y)) ** 2


MODELS: dict[str, ForecastModel] = {
    "geometric_walk": GeometricWalk(),
    "drift_walk": DriftWalk(),
    "linear_trend": LinearTrend(),
}
DEFAULT_MODEL = "geometric_walk"
