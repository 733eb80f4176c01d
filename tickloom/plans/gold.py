"""Materialized gold tables: one-minute bars and the price forecast."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from tickloom.clock import DAY, EPOCH, MINUTE
from tickloom.forecasting.forecast import to_close_series, forecast
from tickloom.forecasting.models import DEFAULT_MODEL, MODELS
from tickloom.functions.epoch import timestamp_literal, period_index
from tickloom.operators.bars import BAR_KEY, BAR_TYPES, build_bars
from tickloom.operators.changes import (
    BAR_CHANGE_TYPES,
    compute_bar_changes,
    find_changed_minutes,
)
from tickloom.plans.silver import SilverTable
from tickloom.sources.inputs import HOSTED_FORECASTS
from tickloom.sources.sinks import AppendSink, Layout, Load, MergeSink
from tickloom.sources.table import Table, cached

MINUTE_BARS = Table("minute_bars", BAR_TYPES)
BAR_CHANGES = Table("bar_changes", BAR_CHANGE_TYPES)
PRICE_FORECAST = Table("price_forecast", HOSTED_FORECASTS.types)

# Load number for bars that were not built from the materialized silver table.
_UNTRACKED_LOAD_NO = -1
_MAX_SKIPPED_GAPS = 24


class BarsTable:
    """The minute bars table in a folder, with its change feed. Load numbers match those of the silver table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        layout = Layout.by_date("trade_date", "window_start", "symbol")
        self.table = MergeSink(spark, MINUTE_BARS, folder, layout)
        self.changes = AppendSink(spark, BAR_CHANGES, BAR_CHANGES.path_in(folder))

    def rebuild(self, trades: DataFrame, load_no: int = _UNTRACKED_LOAD_NO) -> None:
        """Overwrite the whole table with bars built from `trades`."""
        with self.table.load(number=load_no) as load:
            load.replace_all(build_bars(trades))

    def catch_up(self, silver: SilverTable) -> None:
        """Recompute the minutes changed by silver loads since the last call; other date partitions are untouched.

        If any of those loads rebuilt silver, the bars are fully rebuilt too.
        """
        latest_load = silver.table.resume()
        applied_load = self.table.resume()
        if latest_load is None or applied_load == latest_load:
            return
        pending_loads = range(
            0 if applied_load is None else applied_load + 1, latest_load + 1
        )
        if not pending_loads or not all(map(silver.changes.has_load, pending_loads)):
            self.rebuild(silver.trades(), latest_load)
            return
        with self.table.load(number=latest_load) as load:
            self._correct(load, silver, pending_loads)

    def _correct(
        self, load: Load, silver: SilverTable, load_nos: Sequence[int]
    ) -> None:
        with cached(
            find_changed_minutes(
                silver.changes.read_loads(load_nos), one_load=len(load_nos) == 1
            )
        ) as minutes:
            spans = _collect_hourly_spans(minutes)
            partitions = sorted({f"trade_date={start.date()}" for start, _ in spans})
            trades = silver.trades(folders=partitions).filter(_build_span_filter(spans))
            existing = self.table.read(folders=partitions)
            changes = load.log(
                self.changes, compute_bar_changes(minutes, trades, existing)
            )
        # A date partition has at most 1440 bars per symbol, so rewriting it is cheap and keeps it compact.
        upserts = changes.filter("change_type != 'delete'").drop("change_type")
        load.replace_partitions(
            existing.join(changes, BAR_KEY, "left_anti").unionByName(upserts),
            partitions,
        )


def _collect_hourly_spans(minutes: DataFrame) -> list[tuple[datetime, datetime]]:
    """Group `minutes` by hour and return each group's (start of first minute, end of last minute), in time order."""
    indexed = minutes.select(period_index("window_start", MINUTE).alias("minute"))
    hours = indexed.groupBy(floor(col("minute") / 60)).agg(
        F.min("minute"), F.max("minute") + 1
    )
    return [
        (EPOCH + start * MINUTE, EPOCH + stop * MINUTE)
        for _, start, stop in sorted(hours.collect())
    ]


def _build_span_filter(spans: Sequence[tuple[datetime, datetime]]) -> Column:
    """Build a predicate that covers `spans` and lets the scan skip files in the largest gaps between them."""
    if not spans:
        return lit(False)
    gaps = ((earlier[1], later[0]) for earlier, later in pairwise(spans))
    conditions = [
        f"trade_ts >= TIMESTAMP '{spans[0][0]}' AND trade_ts < TIMESTAMP '{spans[-1][1]}'"
    ]
    for start, stop in heapq.nlargest(
        _MAX_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
    ):
        conditions.append(
            f"(trade_ts < TIMESTAMP '{start}' OR trade_ts >= TIMESTAMP '{stop}')"
        )
    return expr(" AND ".join(conditions))


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast configuration. `model` is a key of `MODELS`, and `width` is the prediction interval coverage."""

    training_days: int = 14
    horizon: timedelta = timedelta(hours=2)
    width: float = 0.95
    model: str = DEFAULT_MODEL
    step: timedelta = MINUTE

    def training_start(self, as_of: datetime) -> datetime:
        return as_of - self.training_days * DAY


DEFAULT_FORECAST = ForecastSettings()


def write_forecast(
    bars: DataFrame,
    target: str,
    as_of: datetime,
    settings: ForecastSettings = DEFAULT_FORECAST,
) -> DataFrame:
    """Forecast each symbol's close from its last bar up to `as_of` plus the horizon.

    Overwrites the forecast table in `target` and returns the new run, clustered by time and stamped with `issued_at`.
    """
    series = to_close_series(bars).filter(
        col("ds") >= timestamp_literal(settings.training_start(as_of))
    )
    predictions = forecast(
        series,
        as_of + settings.horizon,
        MODELS[settings.model],
        step=settings.step,
        width=settings.width,
    )
    with cached(predictions.withColumn("issued_at", timestamp_literal(as_of))) as run:
        clustered = run.repartitionByRange("ds", "symbol").sortWithinPartitions(
            "ds", "symbol"
        )
        return PRICE_FORECAST.replace(clustered, target)
