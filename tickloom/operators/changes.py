"""Change data feeds: the changes a load makes to the silver trades, and the resulting changes to the bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.clock import MINUTE
from tickloom.functions.epoch import time_bucket, from_millis
from tickloom.operators.bars import BAR_KEY, BAR_TYPES, build_bars, with_window_end
from tickloom.operators.trades import TRADE_TYPES, version_rank

# Trade columns included in the change feed, in addition to the trade id.
_TRACKED_COLUMNS = (
    "symbol",
    "price",
    "quantity",
    "side",
    "trade_time_ms",
    "ingested_at_ms",
    "cross_sequence",
    "is_block_trade",
)
TRADE_CHANGE_TYPES = {
    "trade_id": "string",
    "change_type": "string",
    **{column: TRADE_TYPES[column] for column in _TRACKED_COLUMNS},
}
BAR_CHANGE_TYPES = {"change_type": "string", **BAR_TYPES}
_POSTIMAGE_CHANGE_TYPES = ["insert", "update_postimage"]


def _row_image() -> Column:
    """Return the tracked columns as a struct, or null for an invalid version, which silver readers never see."""
    return when(col("is_valid"), struct(*_TRACKED_COLUMNS))


def filter_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the incoming versions that are new or supersede the existing version.

    Adds the existing version's `folder`, and its row image as `before`. Both inputs come from
    `validate_latest_versions` and have one row per trade id.
    """
    prior_df = existing_df.select(
        "trade_id",
        version_rank().alias("known_rank"),
        "folder",
        _row_image().alias("before"),
    )
    is_newer = col("known_rank").isNull() | (version_rank() > col("known_rank"))
    return (
        incoming_df.join(prior_df, "trade_id", "left")
        .filter(is_newer)
        .drop("known_rank")
    )


def compute_trade_changes(versions_df: DataFrame) -> DataFrame:
    """Convert the output of `filter_newer_versions` into change records for the clean trades.

    Each row produces an `insert`, a `delete`, an `update_preimage` and `update_postimage` pair, or nothing.
    """
    return _diff_row_images(versions_df, col("before"), _row_image())


def compute_initial_changes(versions_df: DataFrame) -> DataFrame:
    """Return the change records for trades with no prior version: one `insert` per valid version."""
    return versions_df.filter("is_valid").select(
        "trade_id", lit("insert").alias("change_type"), *_TRACKED_COLUMNS
    )


def compute_net_trade_changes(changes_df: DataFrame) -> DataFrame:
    """Collapse the trade changes of consecutive loads, ordered by `load_no`, into the net change per trade."""
    is_postimage = col("change_type").isin(_POSTIMAGE_CHANGE_TYPES)
    image = struct(*_TRACKED_COLUMNS)
    change_order = 2 * col("load_no") + is_postimage.cast("int")
    net_images_df = changes_df.groupBy("trade_id").agg(
        min_by(when(~is_postimage, image), change_order).alias("before"),
        max_by(when(is_postimage, image), change_order).alias("after"),
    )
    return _diff_row_images(net_images_df, col("before"), col("after"))


def _diff_row_images(trades_df: DataFrame, before: Column, after: Column) -> DataFrame:
    images = create_map(
        when(after.isNull(), "delete").otherwise("update_preimage"),
        before,
        when(before.isNull(), "insert").otherwise("update_postimage"),
        after,
    )
    return (
        trades_df.filter(~before.eqNullSafe(after))
        .select("trade_id", explode(images).alias("change_type", "image"))
        .filter("image IS NOT NULL")
        .select("trade_id", "change_type", "image.*")
    )


def find_changed_minutes(changes_df: DataFrame, one_load: bool = False) -> DataFrame:
    """Return the (symbol, minute) pairs whose trades have a net change, across any number of loads.

    Ingestion time is ignored, so the preimage and postimage of a redelivered trade cancel out. With `one_load`,
    each trade changes at most once, so only updates can cancel out and only they are shuffled by trade.
    """
    may_cancel = col("change_type").startswith("update") if one_load else lit(True)
    minute_key = [
        "symbol",
        time_bucket(from_millis("trade_time_ms"), MINUTE).alias("window_start"),
    ]
    weight = when(col("change_type").isin(_POSTIMAGE_CHANGE_TYPES), 1).otherwise(-1)
    return (
        changes_df.filter(may_cancel)
        .groupBy(
            "trade_id",
            *(column for column in _TRACKED_COLUMNS if column != "ingested_at_ms")
        )
        .agg(F.sum(weight).alias("net"))
        .filter("net != 0")
        .select(minute_key)
        .union(changes_df.filter(~may_cancel).select(minute_key))
        .distinct()
    )


def compute_bar_changes(
    minutes_df: DataFrame, trades_df: DataFrame, stored_bars_df: DataFrame
) -> DataFrame:
    """Rebuild the bars for the given minutes, each as an `insert`, `update` or `delete` against `stored_bars_df`.

    The minutes are filtered after aggregation to avoid shuffling trades. If there are few minutes, Spark pushes
    the filter down to the trades.
    """
    # Match the bars' grouping key order so the joins reuse that shuffle and sort.
    join_keys = ["window_start", "symbol"]
    rebuilt_df = build_bars(trades_df).join(minutes_df, join_keys, "semi")
    stored_keys_df = stored_bars_df.join(minutes_df, join_keys, "semi").select(
        *join_keys, lit(True).alias("was_stored")
    )
    changes_df = rebuilt_df.join(stored_keys_df, join_keys, "full").withColumn(
        "change_type", _bar_change_type()
    )
    return with_window_end(changes_df).selectExpr(*BAR_CHANGE_TYPES)


def compute_net_bar_changes(changes_df: DataFrame) -> DataFrame:
    """Collapse the bar changes of consecutive loads, ordered by `load_no`, into the net change per bar."""
    value_columns = [column for column in BAR_TYPES if column not in BAR_KEY]
    latest_df = changes_df.groupBy(BAR_KEY).agg(
        min_by(col("change_type") != "insert", "load_no").alias("was_stored"),
        max_by(struct(*value_columns), "load_no").alias("latest"),
    )
    net_changes_df = latest_df.select(*BAR_KEY, "was_stored", "latest.*").filter(
        "was_stored OR trade_count IS NOT NULL"
    )
    return net_changes_df.withColumn("change_type", _bar_change_type()).selectExpr(
        *BAR_CHANGE_TYPES
    )


def _bar_change_type() -> Column:
    is_new = expr("was_stored IS NOT TRUE")
    return (
        when(is_new, "insert").when(isnull("trade_count"), "delete").otherwise("update")
    )
