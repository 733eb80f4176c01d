"""Alert notice log. Each alert is raised once, and withdrawn when corrected data no longer triggers it."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tickloom.clock import HOUR, MINUTE
from tickloom.functions.epoch import time_bucket, timestamp_literal
from tickloom.metrics.fields import Aggregate, Format
from tickloom.metrics.intraday import build_trade_view
from tickloom.operators import alerts
from tickloom.operators.bars import get_closing_trades
from tickloom.sources.sinks import AppendSink
from tickloom.sources.table import Materializer, Table, caching, unkept

ALERT_NOTICES = Table(
    "alert_notices",
    {
        "alert_name": "string",
        "symbol": "string",
        "alert_ts": "timestamp",
        "notice": "string",
    },
)
_ALERT_KEY = ["alert_name", "symbol", "alert_ts"]
_LAST_TRADE_TIME = Aggregate(
    "trade_time_ms",
    "Last trade time",
    "Time of the period's last trade, in epoch milliseconds.",
    (),
    Format.TIME,
    "unix_millis(max(window_start))",
)


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds that trigger each alert."""

    volume_factor: float = 2.0
    volume_baseline: timedelta = timedelta(days=7)
    imbalance: float = 0.5
    block_trades: int = 2
    stale_after: timedelta = timedelta(minutes=5)
    lag: timedelta = timedelta(seconds=5)


DEFAULT_THRESHOLDS = AlertThresholds()


def evaluate_alerts(
    trades: DataFrame,
    forecasts: DataFrame,
    as_of: datetime,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    keep: Materializer = unkept,
) -> DataFrame:
    """Return the name, symbol and time of each alert triggered by cleaned `trades` and forecasts issued by `as_of`.

    Three alerts share one 15-minute aggregate. `keep` materializes that aggregate and the lag counts.
    """
    market = build_trade_view(trades)
    issued = forecasts.filter(col("issued_at") <= timestamp_literal(as_of))
    summary_15m = keep(
        market.series("ts_15m", ["taker_imbalance", "volume", _LAST_TRADE_TIME])
    )
    closes = build_trade_view(
        get_closing_trades(trades, 15 * MINUTE, ends=summary_15m)
    ).series("ts_15m", ["close_price"])
    hour = time_bucket("bucket_ts", HOUR).alias("bucket_ts")
    hourly_volume = summary_15m.groupBy("symbol", hour).agg(
        F.sum("volume").alias("volume")
    )
    trade_gaps = alerts.detect_trade_gaps(trades, as_of, thresholds.stale_after)
    alerts_by_name = {
        "alert_price_outside_band": alerts.detect_band_breaches(closes, issued),
        "alert_abnormal_volume": alerts.detect_volume_spikes(
            hourly_volume, thresholds.volume_factor, thresholds.volume_baseline
        ),
        "alert_extreme_imbalance": alerts.detect_taker_imbalances(
            summary_15m, thresholds.imbalance
        ),
        "alert_block_trades": alerts.detect_block_trade_clusters(
            trades, thresholds.block_trades
        ),
        "alert_stale_price": trade_gaps.withColumnRenamed("stale_from", "bucket_ts"),
        "alert_lag_p95": alerts.detect_high_lag_hours(
            trades, thresholds.lag, percent=95, keep=keep
        ),
    }
    labeled = (
        df.select(lit(name), "symbol", "bucket_ts").toDF(*_ALERT_KEY)
        for name, df in alerts_by_name.items()
    )
    return reduce(DataFrame.union, labeled)


def get_notice_sink(spark: SparkSession, target: str) -> AppendSink:
    return AppendSink(spark, ALERT_NOTICES, ALERT_NOTICES.path_in(target))


def publish_alert_notices(
    trades: DataFrame,
    forecasts: DataFrame,
    target: str,
    as_of: datetime,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    reread: bool = False,
) -> DataFrame:
    """Append and return the notices needed to reconcile the log in `target` with `evaluate_alerts`.

    Runs are numbered from 1. The log is the only alert state, and each run appends atomically, so reruns and retries
    neither lose nor duplicate notices. A DataFrame's file listing is fixed at creation, so all six alerts see the same
    snapshot of the tables. `trades` is cached during the run, unless `reread` indicates that it is cheap to read again.
    """
    sink = get_notice_sink(trades.sparkSession, target)
    run_no = (sink.last_load() or 0) + 1
    published = sink.read().select(
        *_ALERT_KEY, when(col("notice") == "raised", -1).otherwise(1)
    )
    with caching() as cache:
        shared_trades = trades if reread else cache(trades)
        active_alerts = evaluate_alerts(
            shared_trades, forecasts, as_of, thresholds, cache
        ).withColumn("owed", lit(1))
        pending = (
            active_alerts.union(published)
            .groupBy(_ALERT_KEY)
            .agg(F.sum("owed").alias("owed"))
            .filter("owed != 0")
        )
        sink.append(
            pending.withColumn(
                "notice", when(col("owed") > 0, "raised").otherwise("withdrawn")
            ),
            run_no,
        )
    return sink.read_loads([run_no])
