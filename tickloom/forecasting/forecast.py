"""Convert bars to training series and generate forecasts for any time series."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_seconds

from tickloom.clock import DAY, EPOCH, MINUTE, ceil_to, floor_to
from tickloom.forecasting.models import ForecastModel, z_score
from tickloom.functions.epoch import (
    elapsed,
    timestamp_literal,
    period_index,
    period_start,
)

# Any model fits two points exactly, leaving no degrees of freedom to estimate its error.
MIN_POINTS = 3


def to_close_series(bars: DataFrame) -> DataFrame:
    """Convert bars to a training series of `ds`, `symbol` and the close price as `y`. Gaps are not filled."""
    return bars.selectExpr("window_start AS ds", "symbol", "close_price AS y")


def forecast(
    series: DataFrame,
    until: datetime,
    model: ForecastModel,
    *,
    step: timedelta = MINUTE,
    width: float = 0.95,
    time_col: str = "ds",
    value_col: str = "y",
    group_cols: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Forecast each group's series at every multiple of `step` after its last point and before `until`.

    Timestamps must be unique within a group; null values are skipped. Groups with fewer than three points are
    omitted. The result has the time column, the group columns and `y_forecast`, with `y_lower` and `y_upper`
    bounding a prediction interval with nominal coverage `width`.
    """
    # Measure minutes from a nearby midnight to avoid precision loss in the sums of squares.
    origin = floor_to(until, DAY)
    x = elapsed(timestamp_literal(origin), time_col, MINUTE)
    points = series.select(
        *group_cols, x.alias("x"), col(value_col).cast("double").alias("y")
    )
    fits = model.fit(points.filter("x IS NOT NULL AND y IS NOT NULL"), group_cols)

    last_time = timestamp_seconds(F.round(col("last_x") * 60, 6) + origin.timestamp())
    first_step = period_index(last_time, step) + 1
    last_step = lit((ceil_to(until, step) - EPOCH) // step - 1)
    return (
        fits.filter((col("points") >= MIN_POINTS) & (first_step <= last_step))
        .withColumn("step_no", explode(sequence(first_step, last_step)))
        .withColumn(time_col, period_start(col("step_no"), step))
        .select(time_col, *group_cols, *model.predict(x, z_score(width)).columns)
    )
