"""The recurring refresh job, which updates every layer with newly arrived data."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tickloom.operators.quality import Rule
from tickloom.operators.trades import TRADE_RULES
from tickloom.plans.gold import (
    DEFAULT_FORECAST,
    BarsTable,
    ForecastSettings,
    write_forecast,
)
from tickloom.plans.lake import Lake
from tickloom.plans.publish import publish_views
from tickloom.plans.silver import refresh_silver
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.streaming.ingest import ingest_feed

log = logging.getLogger(__name__)


def refresh_bars(
    spark: SparkSession,
    bronze_path: str,
    target: str,
    rules: Sequence[Rule] = TRADE_RULES,
    full: bool = False,
) -> Lake:
    """Merge new bronze rows into silver, then recompute the affected bars."""
    BarsTable(spark, target).catch_up(
        refresh_silver(spark, bronze_path, target, rules=rules, full=full)
    )
    return Lake(spark, target, own_forecast=True)


def refresh(
    spark: SparkSession,
    bronze_path: str,
    target: str,
    as_of: datetime,
    settings: ForecastSettings = DEFAULT_FORECAST,
    rules: Sequence[Rule] = TRADE_RULES,
    full: bool = False,
) -> Lake:
    """Update silver, bars and forecast in `target` from the new bronze rows, then republish the views over them.

    `full` rebuilds the tables in place from all of bronze, which is required after changing the drop `rules` or losing
    checkpoint state. Later refreshes continue incrementally from there.

    Each step tracks its own progress, so it is safe to rerun after a failure at any step or when there is
    no new data.
    """
    lake = refresh_bars(spark, bronze_path, target, rules, full)
    write_forecast(lake.bars(settings.training_start(as_of)), target, as_of, settings)
    publish_views(lake, target, as_of)
    log.info("forecast and metric views in %s are as of %s", target, as_of)
    return lake


def refresh_from_feed(spark: SparkSession, frames_path: str, target: str) -> Lake:
    """Ingest new frames from all trade topics into bronze, then update silver and bars in `target`."""
    bronze_path = BRONZE_TRADES.path_in(target)
    ingest_feed(spark, frames_path, None, bronze_path)
    return refresh_bars(spark, bronze_path, target)
