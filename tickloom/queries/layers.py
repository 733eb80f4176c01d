"""Queries that build and maintain the silver and gold layers."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.clock import HOUR
from tickloom.metrics.forecast import summarize_direction, summarize_next_hour
from tickloom.operators.bars import build_bars
from tickloom.operators.changes import (
    compute_net_bar_changes,
    compute_net_trade_changes,
)
from tickloom.operators.tallies import combine_counts
from tickloom.operators.trades import STRICT_RULES, TRADE_RULES, lag_ms, to_typed_trades
from tickloom.plans.gold import (
    DEFAULT_FORECAST,
    PRICE_FORECAST,
    BarsTable,
    ForecastSettings,
    write_forecast,
)
from tickloom.plans.lake import Lake
from tickloom.plans.publish import load_published_view
from tickloom.plans.refresh import refresh
from tickloom.plans.silver import SilverTable, refresh_silver
from tickloom.queries.defaults import AS_OF, LOAD_CUTOFFS, resolve_target_folder
from tickloom.sources.files import new_work_folder
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.table import materialize
from tickloom.streaming.replay import land_loads, split_by_arrival


def typed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: all bronze rows with typed columns, before deduplication and validation."""
    return to_typed_trades(Lake(spark, data_dir).read(BRONZE_TRADES)).drop("taker_side")


def silver_trades_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the new bronze rows into the stored silver table, and return its clean trades."""
    folder = resolve_target_folder(spark, target, "silver")
    return refresh_silver(spark, BRONZE_TRADES.path_in(data_dir), folder).trades()


def trades_with_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean trade with the ingestion lag of its latest delivery, which may be negative."""
    trades = Lake(spark, data_dir).trades()
    return trades.select(
        "trade_id",
        "symbol",
        "price",
        "quantity",
        "side",
        "is_block_trade",
        "cross_sequence",
        "trade_time_ms",
        "ingested_at_ms",
        "trade_ts",
        "ingested_ts",
        "notional_usd",
        lag_ms().alias("lag_ms"),
    )


def gold_minute_bars(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the stored one-minute bars: prices, volume, VWAP, taker flow and block trades."""
    bars = BarsTable(spark, resolve_target_folder(spark, target, "bars"))
    bars.rebuild(Lake(spark, data_dir).trades())
    return bars.table.read()


def hourly_bars(
    spark: SparkSession, data_dir: str, width: timedelta = HOUR
) -> DataFrame:
    """Build full bars at a coarser grain for exports that don't need minute resolution."""
    return build_bars(Lake(spark, data_dir).trades(), width)


def gold_price_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: ForecastSettings = DEFAULT_FORECAST,
    target: str | None = None,
) -> DataFrame:
    """Write a two-hour price forecast with 95% prediction bands, trained on 14 days of minute closes."""
    bars = Lake(spark, data_dir).bars(settings.training_start(as_of))
    return write_forecast(
        bars, resolve_target_folder(spark, target, "forecast"), as_of, settings
    ).drop("issued_at")


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Replay the scheduled refresh at each cutoff and at `as_of`, and summarize table state per run and symbol."""
    folder = new_work_folder(spark, "refresh")
    landing_path = BRONZE_TRADES.path_in(folder)
    run_times = [*cuts, as_of]
    snapshots = [
        _snapshot_stored_state(
            refresh(spark, landing_path, folder, run_times[run_no - 1]), run_no
        )
        for run_no in land_loads(
            Lake(spark, data_dir).read(BRONZE_TRADES), cuts, landing_path
        )
    ]
    return reduce(DataFrame.union, snapshots).drop("negative_lag_rows", "notional_usd")


def full_refresh_in_place(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    cuts: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Replay the refresh with a quality rule change, and summarize table state per run and symbol.

    Starting with the second run, trades with negative ingestion lag are also dropped. That run rebuilds the tables
    in place, and subsequent runs are incremental again.
    """
    folder = new_work_folder(spark, "full-refresh")
    landing_path = BRONZE_TRADES.path_in(folder)
    run_times = [*cuts, as_of]
    snapshots = []
    for run_no in land_loads(
        Lake(spark, data_dir).read(BRONZE_TRADES), cuts, landing_path
    ):
        rules = TRADE_RULES if run_no == 1 else STRICT_RULES
        lake = refresh(
            spark,
            landing_path,
            folder,
            run_times[run_no - 1],
            rules=rules,
            full=run_no == 2,
        )
        snapshots.append(_snapshot_stored_state(lake, run_no))
    return reduce(DataFrame.union, snapshots).drop("last_bar_ts", "last_close")


def _snapshot_stored_state(lake: Lake, run_no: int) -> DataFrame:
    """Materialize each symbol's row counts, totals and latest bar so that later runs don't affect the result."""
    bar_metrics = {
        "volume": F.sum("volume"),
        "notional_usd": F.sum("notional_usd"),
        "last_bar_ts": unix_micros(F.max("window_start")),
        "last_close": max_by("close_price", "window_start"),
    }
    summary = combine_counts(
        ["symbol"],
        (
            lake.trades(),
            {"silver_rows": count("*"), "negative_lag_rows": count_if(lag_ms() < 0)},
        ),
        (lake.bars(), {"bar_count": count("*"), **bar_metrics}),
        (lake.read(PRICE_FORECAST), {"forecast_points": count("*")}),
    ).withColumn("last_bar_ts", timestamp_micros("last_bar_ts"))
    # Bar metrics apply only to non-null symbols with bars. Other rows get null instead of the 0 from combine_counts.
    has_bar_metrics = col("symbol").isNotNull() & (col("bar_count") > 0)
    passthrough_cols = (name for name in summary.columns if name not in bar_metrics)
    metric_cols = (when(has_bar_metrics, col(name)).alias(name) for name in bar_metrics)
    return materialize(
        summary.select(
            lit(run_no).alias("refresh_no"), *passthrough_cols, *metric_cols
        ),
        "state",
    )


def stored_forecast_outlook(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Refresh the stored layers, and summarize the resulting forecast's direction and next hour per symbol."""
    folder = resolve_target_folder(spark, target, "outlook")
    lake = refresh(spark, BRONZE_TRADES.path_in(data_dir), folder, as_of)
    view = load_published_view(spark, folder, "forecast")
    closes = lake.intraday(DEFAULT_FORECAST.training_start(as_of)).query(
        ["symbol"], ["close_price"]
    )
    counts = lake.forecasts().groupBy("symbol").agg(count("*").alias("forecast_points"))
    trends = summarize_direction(view).select(
        "symbol", "forecast_first", "forecast_last", "change_pct", "trend"
    )
    outlook = (
        closes.join(counts, "symbol")
        .join(trends, "symbol", "left")
        .join(summarize_next_hour(view), "symbol", "left")
    )
    return outlook.withColumnsRenamed(
        {"close_price": "last_close", "forecast": "forecast_1h"}
    )


def silver_change_feed(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = LOAD_CUTOFFS[-1],
    target: str | None = None,
) -> DataFrame:
    """Return the net inserts, updates and deletes from merging rows ingested at or after `cut` into silver.

    If `target` already has a silver table, all rows are merged and changes are relative to its initial load.
    """
    silver = SilverTable(spark, resolve_target_folder(spark, target, "change-feed"))
    for load in _split_into_loads(
        silver, Lake(spark, data_dir).read(BRONZE_TRADES), cut
    ):
        silver.merge(load)
    return compute_net_trade_changes(silver.changes.read())


def bars_incremental_update(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = LOAD_CUTOFFS[-1],
    target: str | None = None,
) -> DataFrame:
    """Return the stored bars inserted, updated or deleted by rows ingested at or after `cut`.

    If `target` already has the tables, all rows are merged and changes are relative to their initial load.
    """
    folder = resolve_target_folder(spark, target, "bar-update")
    silver = SilverTable(spark, folder)
    bars = BarsTable(spark, folder)
    bars.catch_up(silver)
    for load in _split_into_loads(
        silver, Lake(spark, data_dir).read(BRONZE_TRADES), cut
    ):
        silver.merge(load)
        bars.catch_up(silver)
    return compute_net_bar_changes(bars.changes.read())


def _split_into_loads(
    silver: SilverTable, bronze: DataFrame, cut: datetime
) -> list[DataFrame]:
    return [bronze] if silver.table.exists() else split_by_arrival(bronze, [cut])
