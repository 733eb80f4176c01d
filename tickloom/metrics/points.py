"""Measures over a price time series, shared by the forecast and timeline views.

Each point has a timestamp `ts`, a `price`, optional `lower_bound` and `upper_bound`, and a `row_order` sort key
that determines the first and last point. Each average ignores the points where its own expression is null.
"""

from tickloom.clock import HOUR, MINUTE
from tickloom.metrics.fields import (
    Aggregate,
    Format,
    Formula,
    sample_stddev,
    summed,
    time_between,
)

# Select expressions that map forecast columns to the point schema.
FORECAST_VALUES = (
    "y_forecast AS price",
    "y_lower AS lower_bound",
    "y_upper AS upper_bound",
)

_FIRST = "min_by(price, row_order)"
_LAST = "max_by(price, row_order)"


def level_measures(name: str) -> tuple[Aggregate, ...]:
    """Build price measures: the mean as `name`, and the first, last, min, max and stddev as `<name>_<stat>`."""
    return (
        Aggregate(
            name,
            f"Mean {name}",
            "Unweighted mean over the points.",
            ("level", "average"),
            Format.USD,
            "avg(price)",
        ),
        Aggregate(
            f"{name}_first",
            f"First {name}",
            "The value of the earliest point.",
            ("start",),
            Format.USD,
            _FIRST,
        ),
        Aggregate(
            f"{name}_last",
            f"Last {name}",
            "The value of the latest point.",
            ("end",),
            Format.USD,
            _LAST,
        ),
        Aggregate(
            f"{name}_min",
            f"Lowest {name}",
            "The least value of any point.",
            ("minimum", "floor"),
            Format.USD,
            "min(price)",
        ),
        Aggregate(
            f"{name}_max",
            f"Highest {name}",
            "The greatest value of any point.",
            ("maximum", "ceiling"),
            Format.USD,
            "max(price)",
        ),
        Aggregate(
            f"{name}_stddev",
            f"Deviation of the {name}",
            "Sample standard deviation over the points, null for one point.",
            ("dispersion", "standard deviation"),
            Format.USD,
            sample_stddev("price"),
        ),
    )


CHANGE_MEASURES = (
    Aggregate(
        "change_usd",
        "Change",
        "The last value minus the first.",
        ("move", "difference"),
        Format.USD,
        f"{_LAST} - {_FIRST}",
    ),
    Aggregate(
        "change_pct",
        "Change (%)",
        "The change as a percentage of the first value.",
        ("return",),
        Format.PERCENT,
        f"try_divide({_LAST} - {_FIRST}, {_FIRST}) * 100",
    ),
)

BAND_MEASURES = (
    Aggregate(
        "lower_bound",
        "Lower bound",
        "Mean lower bound of the prediction interval.",
        ("pessimistic case",),
        Format.USD,
        "avg(lower_bound)",
    ),
    Aggregate(
        "upper_bound",
        "Upper bound",
        "Mean upper bound of the prediction interval.",
        ("optimistic case",),
        Format.USD,
        "avg(upper_bound)",
    ),
    Aggregate(
        "band_width",
        "Band width",
        "Mean distance between the bounds.",
        ("spread", "uncertainty"),
        Format.USD,
        "avg(upper_bound - lower_bound)",
    ),
    Aggregate(
        "band_width_pct",
        "Band width (%)",
        "Mean of each point's band width as a percentage of its own price.",
        ("relative uncertainty",),
        Format.PERCENT,
        "avg(try_divide(upper_bound - lower_bound, price) * 100)",
    ),
)

DIRECTION = Formula(
    "direction",
    "Direction",
    "Alta if the last value is above the first, Baixa if below, else Neutro.",
    ("signal", "up or down"),
    Format.TEXT,
    "CASE sign({change_usd}) WHEN 1 THEN 'Alta' WHEN -1 THEN 'Baixa' ELSE 'Neutro' END",
)
COUNT = Aggregate(
    "points",
    "Points",
    "Number of source rows.",
    ("observations", "rows"),
    Format.COUNT,
    "count(*)",
    across=summed,
)
SPAN_MINUTES = Aggregate(
    "span_minutes",
    "Span (minutes)",
    "Minutes from the earliest point to the latest.",
    ("duration in minutes",),
    Format.NUMBER,
    time_between("min(ts)", "max(ts)", MINUTE),
)
SPAN_HOURS = Aggregate(
    "span_hours",
    "Span (hours)",
    "Hours from the earliest point to the latest.",
    ("duration in hours",),
    Format.NUMBER,
    time_between("min(ts)", "max(ts)", HOUR),
)
