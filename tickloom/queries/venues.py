"""Queries on the second exchange."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.second_venue import (
    clean_venue_trades,
    build_venue_bars,
    compare_venues,
)
from tickloom.plans.lake import Lake
from tickloom.sources.inputs import SECOND_VENUE_TRADES


def second_venue_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute bars from the second exchange's trades, preserving exact decimal precision."""
    return build_venue_bars(
        clean_venue_trades(Lake(spark, data_dir).read(SECOND_VENUE_TRADES))
    )


def cross_venue_gap(
    spark: SparkSession, data_dir: str, grain: str = "ts_15m"
) -> DataFrame:
    """Compare the two exchanges' closes and volume shares for each 15-minute period in which both have trades."""
    lake = Lake(spark, data_dir)
    market = lake.market()
    venue_bars = build_venue_bars(
        clean_venue_trades(lake.read(SECOND_VENUE_TRADES)), market.width_of(grain)
    )
    return compare_venues(market.series(grain, ["close_price", "volume"]), venue_bars)
