"""Column expressions shared by several operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, translate

from tickloom.functions.names import make_unique_name


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, num_folds: int, key: str = "doc_id") -> Column:
    """Check whether the CRC-32 of `key` as a string, modulo `num_folds`, equals `fold`. Null keys match no fold."""
    return (crc32(col(key).cast("string")) % num_folds).eqNullSafe(fold)


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return make_unique_name(df.columns, name)
