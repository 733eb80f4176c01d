"""Data quality and completeness queries for trades."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audits
from tickloom.operators.trades import validate_latest_versions, compute_quality_counts
from tickloom.plans.lake import Lake
from tickloom.plans.loads import run_gated_loads, write_quarantine
from tickloom.queries.defaults import resolve_target_folder
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.table import cached, materialize
from tickloom.streaming.watermarked import LATENESS_LIMIT


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts per quality rule, evaluated on the latest version of each trade."""
    bronze = Lake(spark, data_dir).read(BRONZE_TRADES)
    return compute_quality_counts(bronze, validate_latest_versions(bronze))


def quarantined_trades(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write trades rejected from silver to quarantine, along with the rules they failed."""
    bronze = Lake(spark, data_dir).read(BRONZE_TRADES)
    return write_quarantine(bronze, resolve_target_folder(spark, target, "quarantine"))


def quality_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish hourly loads with no missing trade IDs, and return the validation result for each load."""
    return run_gated_loads(
        Lake(spark, data_dir).read(BRONZE_TRADES),
        resolve_target_folder(spark, target, "gate"),
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered trades, whether they changed and the time between deliveries."""
    return audits.find_redeliveries(Lake(spark, data_dir).read(BRONZE_TRADES))


def redelivery_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily redelivery rate using an approximate distinct count of trades."""
    return audits.daily_redelivery_rate(Lake(spark, data_dir).read(BRONZE_TRADES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze rows, clean trades and bars per symbol and day."""
    lake = Lake(spark, data_dir)
    return audits.reconcile_layers(lake.read(BRONZE_TRADES), lake.bars())


def late_arrival_report(
    spark: SparkSession,
    data_dir: str,
    every: timedelta = timedelta(minutes=5),
    delay: timedelta = LATENESS_LIMIT,
) -> DataFrame:
    """Count the rows and trades that a five-minute watermark delay would drop in each five-minute refresh."""
    bronze = Lake(spark, data_dir).read(BRONZE_TRADES)
    with cached(audits.summarize_refreshes(bronze, every)) as refreshes:
        watermarks = materialize(
            audits.compute_refresh_watermarks(refreshes, delay), "watermarks"
        )
    return audits.count_late_data_drops(bronze, watermarks, every)


def lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion lag across all symbols: min, max, and approximate median and tail percentiles."""
    return audits.daily_lag_percentiles(Lake(spark, data_dir).trades())
