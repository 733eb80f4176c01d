"""Read access to the layers and metric views of a data folder."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.clock import EPOCH, HOUR, MINUTE, ceil_to
from tickloom.functions.epoch import period_index
from tickloom.metrics.accuracy import build_accuracy_view, join_actuals
from tickloom.metrics.forecast import build_forecast_view
from tickloom.metrics.intraday import build_intraday_view, build_trade_view
from tickloom.metrics.timeline import HISTORY_SPAN, build_timeline_view
from tickloom.metrics.view import MetricView
from tickloom.operators.bars import build_bars
from tickloom.operators.trades import clean_trades
from tickloom.plans.gold import PRICE_FORECAST, BarsTable
from tickloom.plans.silver import SilverTable
from tickloom.sources import files
from tickloom.sources.inputs import BRONZE_TRADES, HOSTED_FORECASTS, LOOKBACKS
from tickloom.sources.table import Table

# Default dashboard lookback windows in display order, with their length in minutes.
_STANDARD_LOOKBACKS = {"10min": 10, "20min": 20, "1h": 60, "4h": 240, "1d": 1440}


@dataclass(frozen=True)
class Lake:
    """Reader for the tables in `folder`.

    Silver and bars are read from their tables if a refresh has materialized them in the folder, and are
    derived from bronze otherwise. In both cases the `since` filter is pushed down to the scan.

    Forecasts come from the hosted service's table if it exists. If it does not, or `own_forecast` is set, they
    come from the pipeline's own forecast table.
    """

    spark: SparkSession
    folder: str
    own_forecast: bool = False

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, table.path_in(self.folder))

    def read(self, table: Table) -> DataFrame:
        return table.read_from(self.spark, self.folder)

    def trades(self, since: datetime | None = None) -> DataFrame:
        """Return the cleaned trades with a trade time at or after `since`."""
        silver = SilverTable(self.spark, self.folder)
        if silver.table.exists():
            return silver.trades(since)
        return clean_trades(self.read(BRONZE_TRADES), since)

    def bars(self, since: datetime | None = None) -> DataFrame:
        """Return the minute bars that start at or after `since`."""
        bars_table = BarsTable(self.spark, self.folder).table
        return (
            bars_table.read(since)
            if bars_table.exists()
            else build_bars(self._trades_by_minute(since))
        )

    def market(self, since: datetime | None = None) -> MetricView:
        """Return the cheapest view for the measures shared by `build_intraday_view` and `build_trade_view`."""
        if BarsTable(self.spark, self.folder).table.exists():
            return self.intraday(since)
        return build_trade_view(self._trades_by_minute(since))

    def uses_own_forecast(self) -> bool:
        return self.own_forecast or not self.has(HOSTED_FORECASTS)

    def forecast_table(self) -> Table:
        return PRICE_FORECAST if self.uses_own_forecast() else HOSTED_FORECASTS

    def forecasts(self) -> DataFrame:
        """Return all forecast runs. The pipeline's own forecast table holds only one."""
        return self.read(self.forecast_table())

    def current_run(self) -> DataFrame:
        """Return the latest forecast run. Symbols missing from it have no current forecast."""
        forecasts = self.forecasts()
        return forecasts.filter(
            col("issued_at") == forecasts.agg(F.max("issued_at")).scalar()
        )

    def lookbacks(self) -> DataFrame:
        """Return the dashboard lookback windows from the folder, falling back to the five defaults."""
        if self.has(LOOKBACKS):
            return self.read(LOOKBACKS)
        rows = [
            (*lookback, position)
            for position, lookback in enumerate(_STANDARD_LOOKBACKS.items(), start=1)
        ]
        return self.spark.createDataFrame(rows, LOOKBACKS.schema)

    def intraday(self, since: datetime | None = None) -> MetricView:
        bars_table = BarsTable(self.spark, self.folder).table
        # Include the partition column so that filters on `trade_date` can prune partitions.
        return build_intraday_view(
            bars_table.read_placed(since) if bars_table.exists() else self.bars(since)
        )

    def forecast(self) -> MetricView:
        return build_forecast_view(
            self.current_run(), from_issue=self.uses_own_forecast()
        )

    def timeline(self, as_of: datetime) -> MetricView:
        return build_timeline_view(self.bars(as_of - HISTORY_SPAN), self.current_run())

    def accuracy(self) -> MetricView:
        return build_accuracy_view(
            join_actuals(self.forecasts(), self.forecast_period_closes())
        )

    def forecast_period_closes(self) -> DataFrame:
        """Return the 15-minute closes used to evaluate forecasts, skipping trades before the first forecast hour."""
        first_hour = self.forecasts().agg(period_index(F.min("ds"), HOUR)).first()[0]
        since = None if first_hour is None else EPOCH + first_hour * HOUR
        return self.market(since).series("ts_15m", ["close_price"])

    def _trades_by_minute(self, since: datetime | None) -> DataFrame:
        return self.trades(since and ceil_to(since, MINUTE))
