"""Ingestion heartbeats: arrival metrics per symbol and minute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, timestamp_millis, try_subtract

from tickloom.clock import MINUTE
from tickloom.functions.epoch import time_bucket
from tickloom.operators.windows import with_running_aggregate

_ARRIVAL_TYPE = "struct<ingested_at: bigint, trade_time: bigint, cross_sequence: bigint, trade_id: string>"

# Heartbeats store the full first and last arrival structs so that late rows can be merged in.
HEARTBEAT_TYPES = {
    "symbol": "string",
    "window_start": "timestamp",
    "window_count": "bigint",
    "first_arrival": _ARRIVAL_TYPE,
    "last_arrival": _ARRIVAL_TYPE,
}


def build_minute_heartbeats(bronze_df: DataFrame) -> DataFrame:
    """Build one heartbeat per symbol and ingestion minute, counting duplicate and invalid bronze rows too.

    Spark uses a sort-based aggregate here, so the input is kept as flat columns with only one copy of the
    arrival fields.
    """
    arrival = struct("ingested_at", "trade_time", "cross_sequence", "trade_id")
    return bronze_df.groupBy(
        time_bucket(timestamp_millis("ingested_at"), MINUTE).alias("window_start"),
        "symbol",
    ).agg(
        count("*").alias("window_count"),
        F.min(arrival).alias("first_arrival"),
        F.max(arrival).alias("last_arrival"),
    )


def merge_heartbeats(heartbeats_df: DataFrame) -> DataFrame:
    """Merge partial heartbeats into one row per symbol and minute."""
    return heartbeats_df.groupBy("window_start", "symbol").agg(
        F.sum("window_count").alias("window_count"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def with_running_totals(
    heartbeats_df: DataFrame, prior_df: DataFrame | None = None
) -> DataFrame:
    """Add `total_sent`, the cumulative row count per symbol, continuing from the heartbeats in `prior_df`."""
    if prior_df is not None:
        prior_totals_df = prior_df.groupBy("symbol").agg(
            F.max("window_start").alias("window_start"),
            F.sum("window_count").alias("window_count"),
        )
        heartbeats_df = heartbeats_df.unionByName(
            prior_totals_df, allowMissingColumns=True
        )
    totals_df = with_running_aggregate(
        heartbeats_df, ["symbol"], "window_start", "total_sent", F.sum, "window_count"
    )
    return totals_df.filter("first_arrival IS NOT NULL")


def heartbeat_report(heartbeats_df: DataFrame) -> DataFrame:
    """Format heartbeats with running totals for monitoring: ingestion rate, and first and last trade with their lag."""

    def get_trade_id_and_lag(prefix: str) -> list[Column]:
        arrival = col(f"{prefix}_arrival")
        lag = try_subtract(arrival["ingested_at"], arrival["trade_time"])
        return [
            arrival["trade_id"].alias(f"{prefix}_trade_id"),
            lag.alias(f"{prefix}_lag_ms"),
        ]

    return heartbeats_df.select(
        "symbol",
        "window_start",
        "window_count",
        (col("window_count") / MINUTE.total_seconds()).alias("rate_per_s"),
        "total_sent",
        *get_trade_id_and_lag("first"),
        *get_trade_id_and_lag("last"),
    )
