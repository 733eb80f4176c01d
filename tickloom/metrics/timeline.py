"""Timeline metric view: the union of recent minute closes and the current forecast, labeled by `data_kind`."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.metrics import points
from tickloom.metrics.fields import (
    SYMBOL,
    Dimension,
    Format,
    Formula,
    calendar_date,
    exact_time,
    time_bucket,
)
from tickloom.metrics.view import MetricView, Source, ViewDefinition

GRAIN_MINUTES = (30, 60, 240)
HISTORY_SPAN = timedelta(days=7)
# The `data_kind` values for observed and forecast points.
HISTORY, PREDICTION = "Histórico", "Previsão"

DATA_KIND = Dimension(
    "data_kind",
    "Kind of data",
    "Whether the point was observed or is a forecast.",
    ("series", "actual or forecast"),
    Format.TEXT,
    "data_kind",
)

_TIMELINE_MEASURES = (
    Formula(
        "range_pct",
        "Range (%)",
        "Highest minus lowest price, as a percentage of the lowest.",
        ("amplitude",),
        Format.PERCENT,
        "try_divide({price_max} - {price_min}, {price_min}) * 100",
    ),
    Formula(
        "price_cv_pct",
        "Variation (%)",
        "The deviation as a percentage of the mean price.",
        ("coefficient of variation",),
        Format.PERCENT,
        "try_divide({price_stddev}, {price}) * 100",
    ),
    Formula(
        "momentum",
        "Momentum",
        "Change in USD per hour, null for a single instant.",
        ("speed", "slope"),
        Format.USD,
        "try_divide({change_usd}, {span_hours})",
    ),
    Formula(
        "has_band",
        "Has a band",
        "Sim if any point has an upper bound, else Não.",
        ("has interval",),
        Format.TEXT,
        "if({upper_bound} IS NOT NULL, 'Sim', 'Não')",
    ),
)

TIMELINE = ViewDefinition(
    name="timeline",
    comment="Observed closes followed by the forecast, for charts that show both.",
    time_column="ts",
    dimensions=(
        SYMBOL,
        DATA_KIND,
        exact_time("ts"),
        *(time_bucket("ts", minutes) for minutes in GRAIN_MINUTES),
        calendar_date("point_date", "ts"),
    ),
    measures=(
        *points.level_measures("price"),
        *points.CHANGE_MEASURES,
        points.DIRECTION,
        *points.BAND_MEASURES,
        *_TIMELINE_MEASURES,
        points.COUNT,
        points.SPAN_HOURS,
    ),
    # On equal timestamps, `row_order` sorts the observed point before the forecast.
    sources=(
        Source(
            "recent_bars",
            (
                "symbol",
                "window_start AS ts",
                f"'{HISTORY}' AS data_kind",
                "close_price AS price",
                "double(NULL) AS lower_bound",
                "double(NULL) AS upper_bound",
                "unix_micros(window_start) * 2 AS row_order",
            ),
        ),
        Source(
            "run",
            (
                "symbol",
                "ds AS ts",
                f"'{PREDICTION}' AS data_kind",
                *points.FORECAST_VALUES,
                "unix_micros(ds) * 2 + 1 AS row_order",
            ),
            "y_forecast IS NOT NULL",
        ),
    ),
)


def build_timeline_view(bars: DataFrame, forecast_run: DataFrame) -> MetricView:
    """Build the timeline view from bar closes (with null bounds) and all non-null forecasts, even negative ones."""
    return TIMELINE.from_tables(recent_bars=bars, run=forecast_run)
