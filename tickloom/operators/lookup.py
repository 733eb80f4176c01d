"""Look up a load's keys in a large table without shuffling its wide rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
)

from tickloom.functions.names import make_unique_name
from tickloom.sources.table import Materializer, materialize, unkept

MAX_BROADCAST_KEYS = 4_000_000
# With 64-bit words, seven million hashes set about 10% of the bits.
BITMAP_WORDS = 2**20


class Bitmap(NamedTuple):
    """A bitmap of hashes, materialized as a `table` of at most `words` rows, each with a word index and its bits."""

    table: DataFrame
    words: int


def _word_index(hash_value: Column, num_words: int) -> Column:
    return pmod(shiftright(hash_value, 6), lit(num_words))


def _bit_mask(hash_value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), hash_value.bitwiseAND(63).cast("int")
    )


def build_bitmap(hashes_df: DataFrame, num_words: int = BITMAP_WORDS) -> Bitmap:
    """Build a bitmap from a single column of 64-bit hashes and materialize it for reuse across splits."""
    (hash_value,) = map(col, hashes_df.columns)
    bitmap_df = hashes_df.groupBy(_word_index(hash_value, num_words).alias("word")).agg(
        bit_or(_bit_mask(hash_value)).alias("bits")
    )
    return Bitmap(materialize(bitmap_df, "bitmap"), num_words)


def split_by_hashes(
    df: DataFrame,
    row_hash: Column,
    hashes: DataFrame | Bitmap,
    num_words: int = BITMAP_WORDS,
    keep: Materializer = unkept,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `row_hash` may be in the 64-bit `hashes` and rows whose hash definitely is not.

    The hashes are broadcast as a bitmap of at most `num_words` rows, so `df` is not shuffled. As with a Bloom
    filter, more hashes only raise the false positive rate. Rows with the same hash always go to the same output.
    `keep` is applied to the flagged rows so that both outputs can come from a single pass. To split several
    tables by the same hashes, pass the result of `build_bitmap`.
    """
    bitmap = hashes if isinstance(hashes, Bitmap) else build_bitmap(hashes, num_words)
    word_column = make_unique_name(df.columns, "word")
    bits_column = make_unique_name(df.columns, "bits")
    join_condition = _word_index(row_hash, bitmap.words) == col(word_column)
    joined_df = df.join(
        broadcast(bitmap.table.toDF(word_column, bits_column)), join_condition, "left"
    )
    is_bit_set = coalesce(bits_column, lit(0)).bitwiseAND(_bit_mask(row_hash)) != 0
    flag_column = make_unique_name(df.columns, "mark")
    flagged_df = keep(
        joined_df.withColumn(flag_column, is_bit_set).drop(word_column, bits_column)
    )
    return flagged_df.filter(col(flag_column)).drop(flag_column), flagged_df.filter(
        ~col(flag_column)
    ).drop(flag_column)


def filter_by_hashes(
    df: DataFrame, hashes_df: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows of `df` that match a 64-bit hash in `hashes_df`, joining on its only column.

    Up to `broadcast_keys` hashes are broadcast, so small loads avoid a shuffle. Larger sets use a sort-merge
    join, so no hashes pass through the driver.
    """
    (join_key,) = hashes_df.columns
    lookup_df = (
        broadcast(hashes_df)
        if hashes_df.count() <= broadcast_keys
        else hashes_df.hint("merge")
    )
    return materialize(df.join(lookup_df, join_key, "semi"), "matches")
