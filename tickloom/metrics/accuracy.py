"""Accuracy metric view: evaluates forecasts against actual prices."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tickloom.clock import MINUTE
from tickloom.metrics import points
from tickloom.metrics.fields import (
    SYMBOL,
    Aggregate,
    Format,
    calendar_date,
    time_between,
)
from tickloom.metrics.forecast import HORIZON, RUN, horizon_bucket
from tickloom.metrics.view import MetricView, ViewDefinition

_LEAD_TIME = replace(
    HORIZON,
    comment="How long before the point its forecast was issued.",
    sql=horizon_bucket(time_between("issued_at", "ds", MINUTE)),
)

_ERROR_MEASURES = (
    Aggregate(
        "bias",
        "Bias",
        "Mean of forecast minus actual: positive when forecasts run high.",
        ("mean error",),
        Format.USD,
        "avg(error)",
    ),
    Aggregate(
        "mae",
        "Mean absolute error",
        "Mean distance between forecast and actual.",
        ("typical miss",),
        Format.USD,
        "avg(abs(error))",
    ),
    Aggregate(
        "rmse",
        "Root mean square error",
        "Like the mean absolute error, but large misses weigh more.",
        ("standard error",),
        Format.USD,
        "sqrt(avg(error * error))",
    ),
    Aggregate(
        "mape_pct",
        "Mean absolute error (%)",
        "Mean of each miss as a percentage of the actual price.",
        ("relative error",),
        Format.PERCENT,
        "avg(try_divide(abs(error), actual) * 100)",
    ),
    Aggregate(
        "coverage_pct",
        "Band coverage (%)",
        "Of the forecasts with both bounds, the share whose actual lay within them.",
        ("hit rate", "calibration"),
        Format.PERCENT,
        "avg(int(is_covered)) * 100",
    ),
)

ACCURACY = ViewDefinition(
    name="accuracy",
    comment="Error, bias and band coverage of past forecasts.",
    time_column="ds",
    dimensions=(SYMBOL, RUN, _LEAD_TIME, calendar_date("forecast_date", "ds")),
    measures=(points.COUNT, *_ERROR_MEASURES),
)


def join_actuals(forecasts_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Join each forecast to its `actual`, the close price of the period starting at `ds`.

    Only positive forecasts issued before `ds` are kept. Forecasts for periods without trades are dropped.
    """
    actuals_df = periods_df.selectExpr(
        "symbol", "bucket_ts AS ds", "close_price AS actual"
    )
    return forecasts_df.filter("y_forecast > 0 AND ds > issued_at").join(
        actuals_df, ["symbol", "ds"]
    )


def build_accuracy_view(forecast_actuals_df: DataFrame) -> MetricView:
    """Build the accuracy view from forecast rows that have an `actual`."""
    has_bounds = col("y_lower").isNotNull() & col("y_upper").isNotNull()
    accuracy_columns = {
        "error": col("y_forecast") - col("actual"),
        "is_covered": when(
            has_bounds, col("actual").between(col("y_lower"), col("y_upper"))
        ),
    }
    return ACCURACY.over(forecast_actuals_df.withColumns(accuracy_columns))
