"""Deduplicate records to one version per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from tickloom.operators.lookup import split_by_hashes
from tickloom.sources.table import Materializer, materialize, unkept

# Takes a DataFrame, key columns and ordering columns, and returns one row per key.
VersionSelector = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the greatest row by `order`. Nulls sort lowest.

    The remaining columns break ties, so the result is independent of input order. Partial aggregation runs
    before the shuffle, so each task emits one row per key regardless of the number of duplicates.
    """
    columns = rows.columns
    tiebreakers = [column for column in columns if column not in (*key, *order)]
    greatest_df = rows.groupBy(*key).agg(
        F.max(struct(*order, *tiebreakers)).alias("greatest")
    )
    return greatest_df.selectExpr(
        *(column if column in key else f"greatest.{column}" for column in columns)
    )


def settle_repeats(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keep: Materializer = unkept,
) -> DataFrame:
    """Deduplicate like `greatest_per_key`, optimized for jobs that read the result more than once.

    Duplicate keys are found by shuffling only the key hashes. Their rows are deduplicated eagerly and materialized
    in the working directory. All other rows have unique keys and are read from `rows` without a sort or shuffle,
    so `rows` must be deterministic across reads, as file sources are. If `keep` materializes the rows, the input is
    scanned once for its keys and once in full, regardless of how often the result is used.
    """
    key_hash = xxhash64(*key)
    duplicate_hashes_df = (
        rows.groupBy(key_hash.alias("hash")).count().filter("count > 1").select("hash")
    )
    possible_duplicates_df, unique_df = split_by_hashes(
        rows, key_hash, duplicate_hashes_df, keep=keep
    )
    return unique_df.union(
        materialize(greatest_per_key(possible_duplicates_df, key, order), "winners")
    )
