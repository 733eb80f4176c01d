"""Maintain the ingestion heartbeat table, keeping running totals correct for out-of-order data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.clock import MINUTE
from tickloom.functions.epoch import timestamp_literal
from tickloom.operators.heartbeat import (
    HEARTBEAT_TYPES,
    merge_heartbeats,
    build_minute_heartbeats,
    with_running_totals,
)
from tickloom.session import defaults_applied
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.sinks import AppendSink, Layout, MergeSink, BatchOrigin
from tickloom.sources.table import Table, cached
from tickloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_checkpoint_path,
    run_batches,
)

HEARTBEATS = Table("heartbeats", {**HEARTBEAT_TYPES, "total_sent": "bigint"})
# Cumulative row count per symbol, as of each load.
HEARTBEAT_TOTALS = Table(
    "heartbeat_totals", {"symbol": "string", "window_count": "bigint"}
)
# Keep input splits small: each task sorts all its rows, which are several times larger in memory than on disk.
_SMALL_SPLIT_OPTIONS = {"spark.sql.files.maxPartitionBytes": "16m"}


def update_heartbeats(
    spark: SparkSession, bronze_path: str, target: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Incrementally update the heartbeat table in `target` and return it."""
    sink = MergeSink(
        spark,
        HEARTBEATS,
        target,
        Layout.by_date("ingest_date", "window_start", "symbol"),
    )
    totals = AppendSink(spark, HEARTBEAT_TOTALS, HEARTBEAT_TOTALS.path_in(target))
    bronze_df = BRONZE_TRADES.read_stream(spark, bronze_path, pace.batch_files)
    trades_df = bronze_df.select(
        "symbol", "ingested_at", "trade_time", "cross_sequence", "trade_id"
    )
    with defaults_applied(spark, _SMALL_SPLIT_OPTIONS):
        run_batches(
            trades_df,
            partial(_merge, sink, totals),
            get_checkpoint_path(target, HEARTBEATS.name),
            pace,
        )
    return sink.read()


def _merge(
    sink: MergeSink, totals: AppendSink, batch: DataFrame, origin: BatchOrigin
) -> None:
    """Idempotently merge a batch's counts, rewriting the running totals from its earliest date onward.

    Earlier partitions are not read: their counts are the previous load's totals minus the stored counts of the
    partitions being rewritten.
    """
    if sink.has_applied(origin, only_writer=True):
        return
    with sink.load(origin) as load, cached(
        build_minute_heartbeats(batch)
    ) as incoming_df:
        previous_totals_df = totals.read_loads([load.number - 1])
        counts_df = previous_totals_df.union(
            incoming_df.select(previous_totals_df.columns)
        )
        load.log(
            totals,
            counts_df.groupBy("symbol").agg(
                F.sum("window_count").alias("window_count")
            ),
        )
        if not sink.exists():
            load.replace_all(with_running_totals(incoming_df))
        elif date_partitions := sink.partitions_of(incoming_df):
            start = datetime.fromisoformat(date_partitions[0].partition("=")[2])
            stored_df = sink.read(since=start).drop("total_sent")
            baseline_df = previous_totals_df.union(
                stored_df.select("symbol", -col("window_count"))
            )
            affected_df = stored_df.unionByName(incoming_df)
            updated_df = with_running_totals(
                merge_heartbeats(affected_df),
                baseline_df.withColumn(
                    "window_start", timestamp_literal(start - MINUTE)
                ),
            )
            load.replace_partitions(updated_df, sink.partitions_of(affected_df))
