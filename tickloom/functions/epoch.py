"""UTC calendar expressions, computed from the epoch so that they are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    element_at,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tickloom.clock import DAY, SECOND, to_utc, to_millis

# Weekday labels shown on the dashboard, starting with Sunday.
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado")

_FIRST_MS = to_millis(datetime(1900, 1, 1))
_LAST_MS = to_millis(datetime(9999, 1, 1)) - 1


def is_valid_epoch_millis(column: str) -> str:
    """Return a SQL predicate for epoch milliseconds in the years 1900 to 9998, which all engines read consistently.

    The feed may send any 64-bit integer as a timestamp, and one invalid row must not fail every later run.
    """
    return f"{column} >= {_FIRST_MS} AND {column} <= {_LAST_MS}"


def from_millis(column: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if they fail `is_valid_epoch_millis`."""
    return expr(
        f"CASE WHEN {is_valid_epoch_millis(column)} THEN timestamp_millis({column}) END"
    )


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a UTC timestamp literal."""
    return lit(to_utc(dt))


def period_index(time: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods of `width` between the epoch and `time`."""
    if width < SECOND or width % SECOND:
        raise ValueError(
            f"a period must be a positive whole number of seconds, not {width}"
        )
    return floor(unix_seconds(time) / (width // SECOND))


def period_start(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the period at `index`."""
    return timestamp_seconds(index * (width // SECOND))


def time_bucket(time: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing `time`."""
    return period_start(period_index(time, width), width)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional number of `unit`s."""
    return (unix_micros(end) - unix_micros(start)) / (unit / timedelta(microseconds=1))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of `time`."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def weekday_name(day_of_week: Column) -> Column:
    """Return the label for `day_of_week`, where 1 is Sunday."""
    return element_at(lit(list(WEEKDAY_NAMES)), day_of_week)
