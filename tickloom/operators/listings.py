"""Build the trading pair dimension from a change feed that may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tickloom.operators.versions import greatest_per_key

DELETE = "DELETE"

# Schema of a version, which is valid in [start_at, end_at). The current version has a null `end_at`.
VERSION_TYPES = {
    "symbol": "string",
    "start_at": "timestamp",
    "end_at": "timestamp",
    "price": "double",
    "status": "string",
    "remark": "string",
}


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per symbol. Deletes are kept as tombstones so older changes cannot restore a symbol."""
    return greatest_per_key(changes, ["symbol"], ["event_timestamp", "change_id"])


def get_listed_pairs(latest_changes_df: DataFrame) -> DataFrame:
    """Return the currently listed pairs (SCD Type 1) from the output of `deciding_changes`."""
    listed_df = latest_changes_df.filter(col("op") != DELETE)
    return listed_df.select(
        "symbol",
        "price",
        "status",
        "remark",
        col("event_timestamp").alias("updated_at"),
    )


def build_listing_history(changes: DataFrame) -> DataFrame:
    """Build the price and status history of each pair (SCD Type 2).

    Timestamp ties are resolved by the highest change id. A change with the same price and status only
    overwrites the version's remark. A delete closes the version without opening a new one.

    Changes are range-partitioned into blocks of similar size, even if their timestamps are skewed, and merged
    into versions within each block. Only a block's first and last versions can merge across blocks, so only
    those go into a single window partition per symbol.
    """
    is_listed = col("op") != DELETE
    state = struct(
        is_listed.alias("is_listed"),
        when(is_listed, col("price")).alias("price"),
        when(is_listed, col("status")).alias("status"),
    )
    deduplicated_df = greatest_per_key(
        changes, ["symbol", "event_timestamp"], ["change_id"]
    )
    intervals_df = deduplicated_df.repartitionByRange(
        "symbol", "event_timestamp"
    ).select(
        "symbol",
        spark_partition_id().alias("block"),
        col("event_timestamp").alias("start_at"),
        lit(None).cast("timestamp").alias("end_at"),
        state.alias("state"),
        "remark",
    )
    versions_df = _merge_unchanged_intervals(
        _merge_unchanged_intervals(intervals_df)
    ).filter("state.is_listed")
    return versions_df.select(
        "symbol", "start_at", "end_at", "state.price", "state.status", "remark"
    )


def _merge_unchanged_intervals(intervals_df: DataFrame) -> DataFrame:
    """Within each block, merge an open-ended interval with the next one if both have the same state.

    Each block's first and last merged intervals get a null `block`, so a second pass can merge across blocks.
    """
    block_window = Window.partitionBy("symbol", "block").orderBy("start_at")
    state, end = col("state"), col("end_at")
    merges_with_previous = lag(end).over(block_window).isNull() & lag(state).over(
        block_window
    ).eqNullSafe(state)
    flagged_df = intervals_df.withColumns(
        {
            "own_start": when(~merges_with_previous, col("start_at")),
            "joins_next": end.isNull()
            & lead(state).over(block_window).eqNullSafe(state),
            "known_end": coalesce(end, lead("start_at").over(block_window)),
            "block_start": first("start_at").over(block_window),
        }
    )
    merged_df = flagged_df.withColumn(
        "joint_start", F.max("own_start").over(block_window)
    ).filter("NOT joins_next")
    is_interior = (col("joint_start") > col("block_start")) & col(
        "known_end"
    ).isNotNull()
    return merged_df.select(
        "symbol",
        when(is_interior, col("block")).alias("block"),
        col("joint_start").alias("start_at"),
        col("known_end").alias("end_at"),
        "state",
        "remark",
    )
