"""Alert queries over the full history, with one row per alert, and the alert notification log."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import alerts
from tickloom.operators.trades import clean_trades
from tickloom.operators.versions import settle_repeats
from tickloom.plans.lake import Lake
from tickloom.plans.notices import (
    DEFAULT_THRESHOLDS,
    publish_alert_notices,
    get_notice_sink,
)
from tickloom.queries.defaults import AS_OF, LOAD_CUTOFFS
from tickloom.sources.files import new_work_folder
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.table import caching
from tickloom.streaming.replay import split_by_arrival


def alert_price_outside_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute periods that closed outside the band of the latest prior forecast."""
    lake = Lake(spark, data_dir)
    return alerts.detect_band_breaches(lake.forecast_period_closes(), lake.forecasts())


def alert_abnormal_volume(
    spark: SparkSession,
    data_dir: str,
    factor: float = DEFAULT_THRESHOLDS.volume_factor,
    baseline: timedelta = DEFAULT_THRESHOLDS.volume_baseline,
) -> DataFrame:
    """Return hours with more than twice the symbol's mean hourly volume over the preceding week."""
    return alerts.detect_volume_spikes(
        Lake(spark, data_dir).market().series("ts_1h", ["volume"]), factor, baseline
    )


def alert_extreme_imbalance(
    spark: SparkSession, data_dir: str, limit: float = DEFAULT_THRESHOLDS.imbalance
) -> DataFrame:
    """Return 15-minute periods in which the absolute taker imbalance exceeded 50%."""
    periods = (
        Lake(spark, data_dir)
        .market()
        .series("ts_15m", ["taker_imbalance", "volume", "trades"])
    )
    imbalanced_periods = alerts.detect_taker_imbalances(periods, limit)
    return imbalanced_periods.select(
        "symbol", "bucket_ts", "taker_imbalance", "side", "volume", "trades"
    )


def alert_block_trades(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLDS.block_trades
) -> DataFrame:
    """Return hours with more than two block trades, along with the largest block trade in each."""
    return alerts.detect_block_trade_clusters(Lake(spark, data_dir).trades(), threshold)


def alert_stale_price(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    limit: timedelta = DEFAULT_THRESHOLDS.stale_after,
) -> DataFrame:
    """Return gaps of more than five minutes without a trade, including ongoing gaps."""
    return alerts.detect_trade_gaps(Lake(spark, data_dir).trades(), as_of, limit)


def alert_lag_p95(
    spark: SparkSession, data_dir: str, limit: timedelta = DEFAULT_THRESHOLDS.lag
) -> DataFrame:
    """Return hours in which a symbol's p95 ingestion lag exceeded five seconds."""
    return alerts.detect_high_lag_hours(
        Lake(spark, data_dir).trades(), limit, percent=95
    )


def scheduled_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Replay all six alert checks at each cutoff and at `as_of`, and return the notices logged by each run."""
    lake = Lake(spark, data_dir)
    folder = new_work_folder(spark, "alerts")
    cumulative_loads = accumulate(
        split_by_arrival(lake.read(BRONZE_TRADES), cuts), DataFrame.union
    )
    for bronze, run_time in zip(cumulative_loads, [*cuts, as_of]):
        # Cache deliveries: they are narrower than trades, and the cache is reused to rank duplicates.
        with caching() as cache:
            trades = clean_trades(bronze, pick=partial(settle_repeats, keep=cache))
            publish_alert_notices(
                trades, lake.forecasts(), folder, run_time, reread=True
            )
    notice_sink = get_notice_sink(spark, folder)
    return notice_sink.read().selectExpr(
        "int(load_no) AS refresh_no", *notice_sink.table.columns
    )
