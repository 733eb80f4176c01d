"""Queries on the raw feed frames."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickloom.clock import DAY
from tickloom.operators.feed import summarize_connection_health
from tickloom.operators.tallies import combine_counts
from tickloom.plans.dashboard import build_kpi_summary
from tickloom.plans.lake import Lake
from tickloom.plans.loads import backfill_bronze, write_rejects
from tickloom.plans.refresh import refresh_from_feed
from tickloom.queries.defaults import AS_OF, resolve_target_folder
from tickloom.sources.inputs import BRONZE_TRADES, FEED_FRAMES
from tickloom.streaming.ingest import ingest_feed


def ingest_feed_to_bronze(
    spark: SparkSession,
    data_dir: str,
    topic: str = "publicTrade.BTCUSDT",
    target: str | None = None,
) -> DataFrame:
    """Stream one topic's landed frames into a bronze table, and return that table."""
    bronze_path = BRONZE_TRADES.path_in(resolve_target_folder(spark, target, "ingest"))
    ingest_feed(spark, FEED_FRAMES.path_in(data_dir), topic, bronze_path)
    return BRONZE_TRADES.read(spark, bronze_path)


def backfill_all_topics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill bronze for every trading pair from the archived frames, preserving each trade's lineage."""
    return backfill_bronze(
        Lake(spark, data_dir).read(FEED_FRAMES),
        resolve_target_folder(spark, target, "backfill"),
    )


def feed_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write frames and items that fail to decode, with the rejection reason and the payload for repair."""
    return write_rejects(
        Lake(spark, data_dir).read(FEED_FRAMES),
        resolve_target_folder(spark, target, "rejects"),
    )


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery counts, decoding failures and idle time per feed connection."""
    return summarize_connection_health(Lake(spark, data_dir).read(FEED_FRAMES))


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Process the frames through every layer, and return layer row counts and 24-hour KPIs per symbol."""
    lake = refresh_from_feed(
        spark,
        FEED_FRAMES.path_in(data_dir),
        resolve_target_folder(spark, target, "layers"),
    )
    row_counts = combine_counts(
        ["symbol"],
        (lake.read(BRONZE_TRADES), {"bronze_rows": count("*")}),
        (lake.trades(), {"silver_rows": count("*")}),
        (lake.bars(), {"bar_count": count("*")}),
    )
    kpis = build_kpi_summary(lake.market(as_of - DAY), as_of).drop("sell_pressure_pct")
    return row_counts.join(kpis, "symbol", "left").fillna({"trades": 0})
