"""Continuous ingestion of landed feed frames into the bronze table."""

import logging
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tickloom.operators.feed import (
    FEED_REJECTS,
    BRONZE_WITH_LINEAGE,
    decode_frames,
    get_accepted_trades,
    rejects,
)
from tickloom.sources import files
from tickloom.sources.inputs import FEED_FRAMES
from tickloom.sources.sinks import AppendSink, BatchOrigin
from tickloom.sources.table import cached
from tickloom.streaming.runner import AVAILABLE_NOW, Pace, run_batches

log = logging.getLogger(__name__)

# Each decoded batch is cached for its two writes, so cap the batch size to avoid caching an entire backlog.
_MAX_FILES_PER_TRIGGER = 1000


@dataclass
class IngestReport:
    """Metrics for a single ingestion run."""

    rows_sent: int = 0
    rows_rejected: int = 0
    last_trade_id: str | None = None
    last_lag_ms: int | None = None


class FeedIngestion:
    """Appends trades from one topic, or from all trade topics, to the bronze table at `bronze_path`.

    Each topic has its own partition, so several topics can be ingested concurrently. Its rejected records
    and checkpoint are stored under `_ingest`, which readers of the table ignore.
    """

    def __init__(
        self, spark: SparkSession, topic: str | None, bronze_path: str
    ) -> None:
        self.spark, self.topic = spark, topic
        topic_partition = f"topic={quote(topic or 'all', safe='')}"
        self._state = files.join(bronze_path, "_ingest", topic_partition)
        self.trades = AppendSink(
            spark, BRONZE_WITH_LINEAGE, files.join(bronze_path, topic_partition)
        )
        self.rejects = AppendSink(
            spark, FEED_REJECTS, files.join(self._state, "rejects")
        )

    def run(self, frames_path: str, pace: Pace = AVAILABLE_NOW) -> IngestReport:
        report = IngestReport()
        frames_df = FEED_FRAMES.read_stream(
            self.spark, frames_path, pace.batch_files or _MAX_FILES_PER_TRIGGER
        )
        try:
            run_batches(
                frames_df,
                partial(self._append, report),
                files.join(self._state, "checkpoint"),
                pace,
            )
        finally:
            log.info("ingestion of %s closed: %s", self.topic or "all topics", report)
        return report

    def _append(
        self, report: IngestReport, frames_df: DataFrame, origin: BatchOrigin
    ) -> None:
        self.trades.admit(origin)
        load_no = origin.batch_no
        # Trades are written last, so if they already exist, an earlier run counted this load.
        is_replay = self.trades.has_load(load_no)
        is_trade = col("reason").isNull()
        ingest_order = struct(
            "ingested_at", "frame_id", "item_index", "trade_id", "trade_time"
        )
        with cached(decode_frames(frames_df, self.topic)) as decoded_df:
            self.rejects.append(rejects(decoded_df), load_no)
            self.trades.append(get_accepted_trades(decoded_df), load_no)
            if is_replay:
                return
            metrics_df = decoded_df.agg(
                count_if(is_trade), count("reason"), F.max(when(is_trade, ingest_order))
            )
            sent_count, rejected_count, last_trade = metrics_df.first()
        report.rows_sent += sent_count
        report.rows_rejected += rejected_count
        if last_trade is not None:
            report.last_trade_id, report.last_lag_ms = (
                last_trade.trade_id,
                last_trade.ingested_at - last_trade.trade_time,
            )
        log.info(
            "load %d sent %d rows and rejected %d: %s",
            load_no,
            sent_count,
            rejected_count,
            report,
        )


def ingest_feed(
    spark: SparkSession,
    frames_path: str,
    topic: str | None,
    bronze_path: str,
    pace: Pace = AVAILABLE_NOW,
) -> IngestReport:
    """Decode new frames from `frames_path` into the bronze table, quarantining invalid records."""
    return FeedIngestion(spark, topic, bronze_path).run(frames_path, pace)
