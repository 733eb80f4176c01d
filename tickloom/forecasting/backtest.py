"""Replaying models from every midnight in history, on prices they have not seen.

Each day of a series is summarised once. A cutoff's model is put together from the summaries of the days
before it, so the work does not grow with the number of training windows that a point falls in.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    collect_list,
    count,
    explode,
    forall,
    lit,
    max_by,
    regr_sxx,
    regr_sxy,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.clock import DAY, EPOCH, MINUTE
from tickloom.forecasting.forecast import MIN_POINTS
from tickloom.forecasting.models import GeometricWalk, z_score
from tickloom.functions.epoch import (
    time_bucket,
    elapsed,
    timestamp_literal,
    period_index,
    period_start,
)
from tickloom.operators.windows import with_trailing_window


def _sum_array(items: str, term: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda total, item: total + term(item))


def _compute_daily_moments(series: DataFrame, horizon: timedelta) -> DataFrame:
    """Per symbol and day: the centred moments of its points, and its first `horizon` as test points."""
    x = col("x")
    moments = struct(
        F.max("ds").alias("last_ds"),
        max_by("y", "ds").alias("last_y"),
        col("cutoff_ts").alias("midnight"),
        count("*").alias("points"),
        avg(x).alias("mean_x"),
        avg("y").alias("mean_y"),
        regr_sxx("y", x).alias("sxx"),
        regr_sxy("y", x).alias("sxy"),
        (F.min("y") == F.max("y")).alias("is_flat"),
    )
    tests = sort_array(collect_list(when(x < horizon / MINUTE, struct(x, "y"))))
    return (
        series.withColumn("cutoff_ts", time_bucket("ds", DAY))
        .withColumn("x", elapsed("cutoff_ts", "ds", MINUTE))
        .groupBy("symbol", "cutoff_ts")
        .agg(moments.alias("moments"), tests.alias("tests"))
    )


def _with_pooled_linear_fit(cutoffs: DataFrame) -> DataFrame:
    """Pool the moments in `days` into one least-squares line, with x in minutes from the cutoff."""

    def centre(day: Column) -> Column:
        return day["mean_x"] + elapsed("cutoff_ts", day["midnight"], MINUTE)

    def pooled(name: str, distance: Callable[[Column], Column]) -> Column:
        return _sum_array(
            "days",
            lambda day: day[name]
            + day["points"] * (centre(day) - mean_x) * distance(day),
        )

    points, mean_x, mean_y, last_y = map(
        col, ("train_points", "mean_x", "mean_y", "last_y")
    )
    is_flat = forall("days", lambda day: day["is_flat"] & (day["last_y"] == last_y))
    sxx = pooled("sxx", lambda day: centre(day) - mean_x)
    sxy = pooled("sxy", lambda day: day["mean_y"] - mean_y)
    return (
        cutoffs.withColumns(
            {
                "last_y": array_max("days")["last_y"],
                "mean_x": _sum_array("days", lambda day: day["points"] * centre(day))
                / points,
                "mean_y": _sum_array("days", lambda day: day["points"] * day["mean_y"])
                / points,
            }
        )
        .withColumn("slope", when(is_flat, 0.0).otherwise(sxy / sxx))
        .withColumn(
            "intercept", when(is_flat, last_y).otherwise(mean_y - col("slope") * mean_x)
        )
    )


def backtest_trend(
    series: DataFrame, training_days: int, horizon: timedelta
) -> DataFrame:
    """Per symbol and midnight: the linear trend's error over `horizon`, beside that of the last value.

    A cutoff needs three points in the `training_days` before it and one within the horizon after it.
    """
    if horizon > DAY:
        raise ValueError(
            f"the horizon cannot reach past the next cutoff, but is {horizon}"
        )

    def error(point: Column) -> Column:
        return F.abs(col("intercept") + col("slope") * point["x"] - point["y"])

    def mean(term: Callable[[Column], Column]) -> Column:
        return _sum_array("tests", term) / size("tests")

    cutoffs = with_trailing_window(
        _compute_daily_moments(series, horizon),
        ["symbol"],
        "cutoff_ts",
        training_days * DAY,
        lambda before: {
            "days": collect_list("moments").over(before),
            "train_points": F.sum("moments.points").over(before),
        },
        include_current=False,
    ).filter((col("train_points") >= MIN_POINTS) & (size("tests") > 0))
    return _with_pooled_linear_fit(cutoffs).select(
        "symbol",
        "cutoff_ts",
        "train_points",
        size("tests").cast("bigint").alias("test_points"),
        mean(error).alias("mae"),
        (mean(lambda point: error(point) / point["y"]) * 100).alias("mape_pct"),
        mean(lambda point: F.abs(col("last_y") - point["y"])).alias("naive_mae"),
    )


def walk_forward(
    series: DataFrame, training_days: int, min_points: int, width: float
) -> DataFrame:
    """Each point beside the geometric walk's prediction for it, made at the midnight before.

    The model is fitted to the `training_days` before that midnight, if they hold `min_points` points.
    """
    model = GeometricWalk()
    keys = ["symbol", "day"]
    timed = series.withColumns(
        {
            "day": period_index("ds", DAY),
            "x": elapsed(timestamp_literal(EPOCH), "ds", MINUTE),
        }
    )
    # The join implies this filter on one side only. With it on both, they share the shuffles beneath.
    points = timed.filter("symbol IS NOT NULL AND day IS NOT NULL")
    served_days = explode(sequence(col("day") + 1, col("day") + training_days))
    fits = model.combine(model.fit(points, keys).withColumn("day", served_days), keys)
    return points.join(
        fits.filter(col("points") >= max(min_points, MIN_POINTS)), keys
    ).select(
        "symbol",
        "ds",
        period_start(col("day"), DAY).alias("cutoff_ts"),
        col("points").alias("train_points"),
        col("y").alias("actual"),
        *model.predict(col("x"), z_score(width)).columns,
    )
