"""The four dashboard datasets, and the job that writes and validates them.

A lookback window includes only buckets that start within it, so a bucket that straddles its start is excluded entirely.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from tickloom.clock import DAY, MINUTE, ceil_to
from tickloom.functions.epoch import elapsed, timestamp_literal
from tickloom.functions.numeric import percent_change
from tickloom.metrics.forecast import build_forecast_view
from tickloom.metrics.intraday import build_intraday_view
from tickloom.metrics.timeline import HISTORY_SPAN
from tickloom.metrics.view import MetricView
from tickloom.operators.tallies import combine_counts
from tickloom.plans.lake import Lake
from tickloom.sources import files
from tickloom.sources.table import write_table

FIVE_MINUTES = 5 * MINUTE
QUARTER_HOUR = 15 * MINUTE
# Labels for the two price chart series.
HISTORY, PREDICTION = "Historico", "Previsao"
# Thresholds for classifying a lookback window as up or down, as multiples of its opening price.
UP_ABOVE, DOWN_BELOW = 1.001, 0.999


def build_kpi_summary(market: MetricView, as_of: datetime) -> DataFrame:
    """Return last price, return, notional, buy/sell pressure and trade count per symbol for the last 24 hours."""
    last_price = market.measure("close_price").named("last_price")
    measures = [
        last_price,
        "return_pct",
        "notional",
        "buy_pressure_pct",
        "sell_pressure_pct",
        "trades",
    ]
    return market.since(ceil_to(as_of - DAY, FIVE_MINUTES)).query(["symbol"], measures)


def build_price_chart(
    market: MetricView, forecast: MetricView, as_of: datetime
) -> DataFrame:
    """Return seven days of 15-minute closes, followed by the forecast points and their prediction intervals."""
    last_week = market.since(ceil_to(as_of - HISTORY_SPAN, QUARTER_HOUR))
    history = last_week.series("ts_15m", ["close_price"]).select(
        "symbol",
        col("bucket_ts").alias("ts"),
        lit(HISTORY).alias("data_kind"),
        col("close_price").alias("price"),
    )
    predictions = forecast.rows.select(
        "symbol",
        "ts",
        lit(PREDICTION).alias("data_kind"),
        "price",
        "lower_bound",
        "upper_bound",
    )
    return history.unionByName(predictions, allowMissingColumns=True).orderBy(
        "symbol", "ts", "data_kind"
    )


def build_flow_chart(market: MetricView, as_of: datetime) -> DataFrame:
    """Return 15-minute buy and sell volumes for the last 24 hours, with sells also negated for a mirrored chart."""
    flow = market.since(ceil_to(as_of - DAY, QUARTER_HOUR)).series(
        "ts_15m", ["buy_volume", "sell_volume"]
    )
    buy_volume = col("buy_volume")
    sell_volume = col("sell_volume")
    mirrored = flow.withColumns(
        {"sell_volume_neg": 0 - sell_volume, "net_volume": buy_volume - sell_volume}
    )
    return mirrored.orderBy("symbol", "bucket_ts")


def build_rolling_table(
    market: MetricView,
    lookbacks: DataFrame,
    as_of: datetime,
    first_and_last: bool = False,
) -> DataFrame:
    """Compute price change and volume per symbol and lookback, using five-minute buckets for every window length.

    By default the change is measured from the minimum bucket open to the maximum bucket close, which biases it upward.
    With `first_and_last` it is measured from the first open to the last close.
    """
    joined = _join_lookbacks(
        market.series("ts_5m", ["open_price", "close_price", "volume"]),
        lookbacks,
        as_of,
    )
    if first_and_last:
        opening = min_by("open_price", "bucket_ts")
        current = max_by("close_price", "bucket_ts")
    else:
        opening = F.min("open_price")
        current = F.max("close_price")
    outcome = when(current > opening * UP_ABOVE, "Alta").when(
        current < opening * DOWN_BELOW, "Queda"
    )
    summary = joined.groupBy("symbol", "janela", "ordem").agg(
        opening.alias("open_price"),
        current.alias("current_price"),
        percent_change(opening, current).alias("change_pct"),
        F.sum("volume").alias("volume"),
        outcome.otherwise("Estavel").alias("outcome"),
    )
    return summary.orderBy("symbol", "ordem", "janela")


def _join_lookbacks(
    buckets: DataFrame, lookbacks: DataFrame, as_of: datetime
) -> DataFrame:
    """Join each bucket to the lookback windows that contain it.

    Bucket ages are binned by bit length, and each lookback is exploded into the bins it overlaps (at most 31).
    This turns a range join into an equi-join. Buckets after `as_of` are treated as having age 0.
    """

    def bit_length(minutes: Column) -> Column:
        return length(F.bin(floor(greatest(minutes, lit(0)))))

    age_minutes = elapsed("bucket_ts", timestamp_literal(as_of), MINUTE)
    binned = lookbacks.withColumn(
        "age", explode(sequence(lit(1), bit_length(col("minutos"))))
    )
    return (
        buckets.withColumn("age", bit_length(age_minutes))
        .join(binned, "age")
        .filter(age_minutes <= col("minutos"))
    )


def cap_lookbacks(lookbacks: DataFrame, max_lookback: timedelta) -> DataFrame:
    """Cap the length of each lookback window at `max_lookback`."""
    return lookbacks.withColumn(
        "minutos", least("minutos", lit(max_lookback // MINUTE))
    )


def check_dataset_completeness(
    datasets: Mapping[str, DataFrame], lookbacks: DataFrame
) -> DataFrame:
    """Report whether each symbol has KPIs, price history, a forecast with bounds, flow and every lookback window."""
    is_forecast = col("data_kind") == PREDICTION
    has_band = col("lower_bound").isNotNull() & col("upper_bound").isNotNull()
    chart_counts = {
        "history_points": count_if(~is_forecast),
        "forecast_points": count_if(is_forecast),
        "band_points": count_if(is_forecast & has_band),
    }
    counts = combine_counts(
        ["symbol"],
        (datasets["kpis_24h"], {"has_kpis": count("*")}),
        (datasets["price_timeline"], chart_counts),
        (datasets["buy_sell_flow"], {"flow_rows": count("*")}),
        (datasets["rolling_summary"], {"lookback_rows": count("*")}),
    )
    has_all_lookbacks = col("lookback_rows") == lookbacks.agg(count("*")).scalar()
    passed = (
        least("has_kpis", "history_points", "band_points", "flow_rows") > 0
    ) & has_all_lookbacks
    return counts.withColumns({"has_kpis": col("has_kpis") > 0, "passed": passed})


def refresh_dashboard(
    lake: Lake, target: str, as_of: datetime, max_lookback: timedelta
) -> DataFrame:
    """Overwrite the four datasets in `target` and return their `check_dataset_completeness` results.

    The inputs are snapshotted once, so the datasets stay consistent even while new data arrives. Lookback
    windows are capped at `max_lookback`.
    """
    snapshot = files.join(target, "_snapshot")
    market = build_intraday_view(
        write_table(
            lake.bars(as_of - max(HISTORY_SPAN, max_lookback)), snapshot, "bars"
        )
    )
    forecast = build_forecast_view(
        write_table(lake.current_run(), snapshot, "forecast")
    )
    lookbacks = cap_lookbacks(lake.lookbacks(), max_lookback)
    datasets = {
        "kpis_24h": build_kpi_summary(market, as_of),
        "price_timeline": build_price_chart(market, forecast, as_of),
        "buy_sell_flow": build_flow_chart(market, as_of),
        "rolling_summary": build_rolling_table(market, lookbacks, as_of),
    }
    return check_dataset_completeness(
        {name: write_table(df, target, name) for name, df in datasets.items()},
        lookbacks,
    )
