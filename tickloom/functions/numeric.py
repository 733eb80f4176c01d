"""Ratios and number parsing. Division by zero and unparseable numbers return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`."""
    return try_divide(part, total) * 100


def percent_change(start: Column, end: Column) -> Column:
    """Return the percentage change from `start` to `end`."""
    return percent(end - start, start)


def label_by_sign(value: Column, positive: str, negative: str, default: str) -> Column:
    """Return the label for the sign of `value`, or `default` if it is zero or null."""
    return when(value > 0, positive).when(value < 0, negative).otherwise(default)


def parse_finite_double(text: Column) -> Column:
    """Parse `text` as a finite decimal number.

    A plain cast would also accept NaN, infinities, hexadecimal and type suffixes such as the one in `1d`.
    """
    value = text.try_cast("double")
    return when(~text.rlike(r"[^0-9eE+\-.\s]") & (F.abs(value) < float("inf")), value)
