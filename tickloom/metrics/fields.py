"""Metric view fields. They are defined as Spark SQL strings, so they need no session and can be published as is."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import StrEnum
from typing import Any, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.clock import DAY, SECOND


class Format(StrEnum):
    """Display patterns for `format_number` and `date_format`. They do not affect the underlying values."""

    TEXT = "text"
    TIME = "yyyy-MM-dd HH:mm"
    DATE = "yyyy-MM-dd"
    USD = "$#,##0.00"
    WHOLE_USD = "$#,##0"
    QUANTITY = "#,##0.0000"
    NUMBER = "#,##0.00"
    COUNT = "#,##0"
    PERCENT = "0.00'%'"
    FRACTION = "0.00%"


@dataclass(frozen=True)
class Field:
    """A named SQL expression with descriptive metadata for users and BI tools."""

    name: str
    display_name: str
    comment: str
    synonyms: tuple[str, ...]
    format: Format
    sql: str

    @property
    def metadata(self) -> dict[str, Any]:
        return {
            "display_name": self.display_name,
            "comment": self.comment,
            "synonyms": list(self.synonyms),
            "format": self.format.value,
        }

    def named(self, name: str) -> Self:
        """Return a copy of this field with a different column name."""
        return replace(self, name=name)


@dataclass(frozen=True)
class Dimension(Field):
    """A field used to group or filter source rows.

    `resolution` is the granularity of a dimension that truncates the view's time column. Time buckets that support
    rollups also set `width` to the same value.
    """

    width: timedelta | None = None
    resolution: timedelta | None = None

    @property
    def column(self) -> Column:
        return expr(self.sql)


@dataclass(frozen=True)
class Aggregate(Field):
    """A measure computed from a group of source rows.

    `across` aggregates the measure over multiple time buckets, given the value and bucket time columns. Without
    it, the measure cannot be evaluated over a trailing window.
    """

    across: Callable[[Column, Column], Column] | None = None


@dataclass(frozen=True)
class Formula(Field):
    """A measure derived from other measures of the same group, referenced in its SQL as `{name}` placeholders."""


Measure = Aggregate | Formula


def summed(value: Column, time: Column) -> Column:
    """Return the sum across time buckets."""
    return F.sum(value)


def highest(value: Column, time: Column) -> Column:
    """Return the maximum across time buckets."""
    return F.max(value)


def lowest(value: Column, time: Column) -> Column:
    """Return the minimum across time buckets."""
    return F.min(value)


SYMBOL = Dimension(
    "symbol",
    "Symbol",
    "The trading pair.",
    ("pair", "ticker", "market"),
    Format.TEXT,
    "symbol",
)


def periods_since_epoch(time: str, width: timedelta) -> str:
    """Return SQL for the index of the epoch-aligned period containing `time`, independent of the session time zone."""
    return f"floor(unix_seconds({time}) / {width // SECOND})"


def time_between(start: str, end: str, unit: timedelta) -> str:
    """Return SQL for the elapsed time from `start` to `end`, as a fractional number of `unit`s."""
    return (
        f"(unix_micros({end}) - unix_micros({start})) / {unit // timedelta.resolution}"
    )


def sample_stddev(column: str) -> str:
    """Return SQL for the sample standard deviation: null for a single value and exactly 0 if all values are equal.

    Merging partial moments can leave a floating-point error of about 1e-12, making a constant price appear to vary.
    """
    return f"stddev_samp({column}) * int(max({column}) > min({column}))"


def time_bucket(time: str, minutes: int) -> Dimension:
    """Build a dimension that floors the `time` column to a multiple of `minutes`, named like `ts_15m` or `ts_4h`."""
    label = f"{minutes}m" if minutes % 60 else f"{minutes // 60}h"
    width = timedelta(minutes=minutes)
    return Dimension(
        f"ts_{label}",
        f"Time ({label})",
        f"Start of the epoch-aligned period of {minutes} minutes.",
        (label, f"{minutes} minutes"),
        Format.TIME,
        f"timestamp_seconds({periods_since_epoch(time, width)} * {width // SECOND})",
        width=width,
        resolution=width,
    )


def exact_time(time: str) -> Dimension:
    """Build a dimension named `ts` for the untruncated `time` column."""
    comment = "The point's own time, not floored."
    return Dimension(
        "ts",
        "Time",
        comment,
        ("timestamp",),
        Format.TIME,
        time,
        resolution=timedelta.resolution,
    )


def calendar_date(name: str, time: str) -> Dimension:
    """Build a dimension for the UTC date of the `time` column."""
    date_sql = f"date_from_unix_date(int({periods_since_epoch(time, DAY)}))"
    return Dimension(
        name,
        "Date",
        "The UTC calendar date.",
        ("day",),
        Format.DATE,
        date_sql,
        resolution=DAY,
    )
