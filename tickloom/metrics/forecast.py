"""Forecast metric view: level, direction and uncertainty of the predicted price."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from tickloom.clock import DAY, MINUTE
from tickloom.functions.numeric import label_by_sign
from tickloom.metrics import points
from tickloom.metrics.fields import (
    SYMBOL,
    Dimension,
    Format,
    Formula,
    calendar_date,
    exact_time,
    time_between,
    time_bucket,
)
from tickloom.metrics.view import MetricView, Source, ViewDefinition

GRAIN_MINUTES = (30, 60, 240)
# Horizon bucket labels and their inclusive upper bounds in minutes, in ascending order. The last is unbounded.
HORIZON_BUCKETS = {"0-1h": 60, "1-4h": 240, "4-12h": 720, "12-24h": float("inf")}
# Forecast horizon measured from the run's issue time. Null for backfilled points at or before that time.
MINUTES_AFTER_ISSUE = (
    f"CASE WHEN ds > issued_at THEN {time_between('issued_at', 'ds', MINUTE)} END"
)


def day_ahead_horizon_minutes(run_end: str) -> str:
    """Return SQL for a point's horizon in minutes in a day-ahead run, assuming `run_end` is 24 hours ahead."""
    return f"{DAY // MINUTE} - {time_between('ds', run_end, MINUTE)}"


def horizon_bucket(minutes_ahead: str) -> str:
    """Return SQL that maps `minutes_ahead` to its horizon bucket label."""
    cases = (
        f"WHEN {minutes_ahead} <= double('{max_minutes}') THEN '{label}'"
        for label, max_minutes in HORIZON_BUCKETS.items()
    )
    return f"CASE {' '.join(cases)} END"


def _valid_points_source(extra_column: str) -> Source:
    return Source(
        "run",
        (
            "symbol",
            "ds AS ts",
            *points.FORECAST_VALUES,
            "ds AS row_order",
            extra_column,
        ),
        "y_forecast > 0",
    )


def horizon_order() -> Column:
    """Return a sort key that orders `horizon_bucket` from shortest to longest horizon."""
    return array_position(lit(list(HORIZON_BUCKETS)), col("horizon_bucket"))


HORIZON = Dimension(
    "horizon_bucket",
    "Horizon",
    "How far ahead the point lies.",
    ("lead time", "distance"),
    Format.TEXT,
    horizon_bucket("minutes_ahead"),
)
RUN = Dimension(
    "issued_at",
    "Run",
    "When the forecast was issued.",
    ("issue time", "vintage"),
    Format.TIME,
    "issued_at",
)

_RISK_MEASURES = (
    Formula(
        "confidence_score",
        "Confidence score",
        "100 minus the relative band width; it can be negative.",
        ("confidence", "certainty"),
        Format.NUMBER,
        "100 - {band_width_pct}",
    ),
    Formula(
        "upside_pct",
        "Upside (%)",
        "How far the mean upper bound lies above the mean forecast.",
        ("best case gain",),
        Format.PERCENT,
        "try_divide({upper_bound} - {forecast}, {forecast}) * 100",
    ),
    Formula(
        "downside_pct",
        "Downside (%)",
        "How far the mean lower bound lies below the mean forecast.",
        ("worst case loss",),
        Format.PERCENT,
        "try_divide({forecast} - {lower_bound}, {forecast}) * 100",
    ),
    Formula(
        "risk_asymmetry",
        "Risk asymmetry",
        "Upside over downside, null when there is no downside.",
        ("reward to risk", "skew"),
        Format.NUMBER,
        "try_divide({upper_bound} - {forecast}, {forecast} - {lower_bound})",
    ),
)

FORECAST = ViewDefinition(
    name="forecast",
    comment="Level, direction and uncertainty of one forecast run.",
    time_column="ts",
    dimensions=(
        SYMBOL,
        exact_time("ts"),
        *(time_bucket("ts", minutes) for minutes in GRAIN_MINUTES),
        HORIZON,
        calendar_date("forecast_date", "ts"),
    ),
    measures=(
        *points.level_measures("forecast"),
        *points.CHANGE_MEASURES,
        points.DIRECTION.named("trend"),
        *points.BAND_MEASURES,
        *_RISK_MEASURES,
        points.COUNT,
        points.SPAN_MINUTES,
        points.SPAN_HOURS,
    ),
    sources=(_valid_points_source("minutes_ahead"),),
)
FORECAST_RUNS = replace(
    FORECAST,
    name="forecast_runs",
    comment="The forecast measures over all runs. Runs overlap in time, so group by run.",
    dimensions=tuple(
        RUN if dimension is HORIZON else dimension for dimension in FORECAST.dimensions
    ),
    sources=(_valid_points_source("issued_at"),),
)


def build_forecast_view(run_df: DataFrame, from_issue: bool = False) -> MetricView:
    """Build the forecast view from the positive forecasts of a single run.

    If `from_issue` is set, horizons are measured from the issue time. Otherwise the run is treated as day-ahead, and
    horizons are counted back from its latest timestamp, whether or not that point is valid.
    """
    with_run_end_df = run_df.withColumn("run_end", run_df.agg(F.max("ds")).scalar())
    horizon_sql = (
        MINUTES_AFTER_ISSUE if from_issue else day_ahead_horizon_minutes("run_end")
    )
    return FORECAST.from_tables(
        run=with_run_end_df.withColumn("minutes_ahead", expr(horizon_sql))
    )


def build_forecast_runs_view(forecasts_df: DataFrame) -> MetricView:
    """Build a view of the positive forecasts from all runs, with `issued_at` replacing the horizon dimension."""
    return FORECAST_RUNS.from_tables(run=forecasts_df)


def summarize_direction(view: MetricView) -> DataFrame:
    """Return each symbol's change from first to last forecast point, labeled ALTA, BAIXA or LATERAL by its sign."""
    change_df = view.query(
        ["symbol"], ["change_pct", "forecast_first", "forecast_last"]
    )
    return change_df.withColumn(
        "trend", label_by_sign(col("change_pct"), "ALTA", "BAIXA", "LATERAL")
    )


def summarize_next_hour(view: MetricView) -> DataFrame:
    """Return each symbol's mean price and relative band width over the first hour of the forecast."""
    return view.query(
        ["symbol"], ["forecast", "band_width_pct"], where="horizon_bucket = '0-1h'"
    )
