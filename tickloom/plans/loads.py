"""Idempotent batch loads. Each overwrites its table in `target`, so reruns create no duplicates."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.clock import HOUR
from tickloom.functions.epoch import time_bucket
from tickloom.operators.feed import (
    FEED_REJECTS,
    BRONZE_WITH_LINEAGE,
    decode_frames,
    get_accepted_trades,
    rejects,
)
from tickloom.operators.quality import Action, validate_loads, get_publishable_rows
from tickloom.operators.trades import TRADE_RULES, get_quarantined_rows, to_typed_trades
from tickloom.sources.table import write_table

# Same as the silver rules, except that a null trade id fails the whole load.
GATE_RULES = tuple(
    replace(rule, action=Action.FAIL) if rule.name == "not_null_trade_id" else rule
    for rule in TRADE_RULES
)


def backfill_bronze(frames: DataFrame, target: str) -> DataFrame:
    """Rebuild the bronze table from archived frames, for every trade topic."""
    return BRONZE_WITH_LINEAGE.replace(
        get_accepted_trades(decode_frames(frames)), target
    )


def write_rejects(frames: DataFrame, target: str) -> DataFrame:
    """Write the archived frames and items that cannot be decoded to the rejects table."""
    return FEED_REJECTS.replace(rejects(decode_frames(frames)), target)


def write_quarantine(bronze: DataFrame, target: str) -> DataFrame:
    """Write the rows dropped by the silver rules to the quarantine table."""
    return write_table(get_quarantined_rows(bronze), target, "quarantined_trades")


def run_gated_loads(
    bronze: DataFrame, target: str, period: timedelta = HOUR
) -> DataFrame:
    """Validate each ingestion `period` as one load, publish rows from passing loads, and return the validation results.

    All loads are validated in a single pass, so a failed load does not block the others.
    """
    trades = to_typed_trades(bronze).withColumn(
        "load_ts", time_bucket("ingested_ts", period)
    )
    validation_results = write_table(
        validate_loads(trades, GATE_RULES, "load_ts"), target, "load_verdicts"
    )
    write_table(
        get_publishable_rows(trades, GATE_RULES, "load_ts", validation_results),
        target,
        "published_trades",
    )
    return validation_results
