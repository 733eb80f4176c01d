"""Maintain the current trading pair listings and their history from the CDC feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from tickloom.operators.listings import (
    VERSION_TYPES,
    deciding_changes,
    get_listed_pairs,
    build_listing_history,
)
from tickloom.sources.inputs import LISTING_CHANGES
from tickloom.sources.sinks import Layout, MergeSink, BatchOrigin
from tickloom.sources.table import Table, cached
from tickloom.streaming.latest import SYMBOL_LAYOUT, upsert_latest
from tickloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_checkpoint_path,
    run_batches,
)

_CHANGE_TYPES = {
    column: dtype
    for column, dtype in LISTING_CHANGES.types.items()
    if column != "ingested_at"
}
LATEST_CHANGES = Table("listings_latest", _CHANGE_TYPES)
CHANGE_LOG = Table("listings_log", _CHANGE_TYPES)
HISTORY = Table("listings_history", VERSION_TYPES)

_HISTORY_SHARDS = 32


def _read_changes(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    return LISTING_CHANGES.read_stream(spark, path, pace.batch_files).select(
        *_CHANGE_TYPES
    )


def update_listings(
    spark: SparkSession, changes_path: str, target: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert new changes into the table in `target` and return the currently listed pairs.

    A delisted pair stays in the stored table as a tombstone.
    """
    sink = MergeSink(spark, LATEST_CHANGES, target, SYMBOL_LAYOUT)
    merge_batch = partial(upsert_latest, sink, deciding_changes)
    checkpoint_path = get_checkpoint_path(target, LATEST_CHANGES.name)
    run_batches(
        _read_changes(spark, changes_path, pace), merge_batch, checkpoint_path, pace
    )
    return get_listed_pairs(sink.read())


def update_listing_history(
    spark: SparkSession, changes_path: str, target: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Merge new changes into the SCD Type 2 history table in `target` and return it.

    Every change is also written to a change log, because a no-op change can start a new version once a
    late-arriving change is ordered just before it.
    """
    history = MergeSink(spark, HISTORY, target, _build_symbol_layout("start_at"))
    merge_batch = partial(
        _merge_history,
        history,
        MergeSink(spark, CHANGE_LOG, target, _build_symbol_layout("event_timestamp")),
    )
    run_batches(
        _read_changes(spark, changes_path, pace),
        merge_batch,
        get_checkpoint_path(target, HISTORY.name),
        pace,
    )
    return history.read()


def _build_symbol_layout(time_col: str) -> Layout:
    return Layout.by_hash("symbol", time_col, shards=_HISTORY_SHARDS, segmented=True)


def _merge_history(
    history: MergeSink, change_log: MergeSink, batch: DataFrame, origin: BatchOrigin
) -> None:
    """Rebuild the recent versions of changed symbols, reading only the affected shards of both tables."""
    if history.has_applied(origin):
        return
    if not change_log.has_applied(origin):
        with change_log.load(origin) as load:
            load.add(batch)
    if not history.exists():
        with history.load(origin) as load:
            load.replace_all(build_listing_history(change_log.read()))
        return
    shards = history.partitions_of(batch)
    stored_df = history.read_placed(folders=shards).withColumn(
        "folder", history.layout.folder
    )
    with history.load(origin) as load, cached(
        _find_rebuild_start_times(batch, stored_df)
    ) as start_times_df:
        min_start_time = timestamp_micros(
            lit(start_times_df.agg(unix_micros(F.min("rebuild_from"))).first()[0])
        )

        def filter_to_rebuild_range(df: DataFrame, time_col: str) -> DataFrame:
            recent_df = df.filter(col(time_col) >= min_start_time).join(
                start_times_df, "symbol"
            )
            return recent_df.filter(col(time_col) >= col("rebuild_from")).drop(
                "rebuild_from"
            )

        load.remove(
            filter_to_rebuild_range(stored_df, "start_at"), ["symbol", "start_at"]
        )
        load.add(
            build_listing_history(
                filter_to_rebuild_range(
                    change_log.read(folders=shards), "event_timestamp"
                )
            )
        )


def _find_rebuild_start_times(
    incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return, per changed symbol, the start time of the last version before its earliest new change.

    That version's end time may change, but earlier versions are unaffected. If there is no such version, the
    time of the earliest new change is used.
    """
    first_changes_df = incoming_df.groupBy("symbol").agg(
        F.min("event_timestamp").alias("first_change")
    )
    prior_versions_df = (
        stored_df.join(first_changes_df, "symbol")
        .filter("start_at < first_change")
        .groupBy("symbol")
        .agg(F.max("start_at").alias("last_start"))
    )
    start_time = coalesce("last_start", "first_change")
    return first_changes_df.join(prior_versions_df, "symbol", "left").select(
        "symbol", start_time.alias("rebuild_from")
    )
