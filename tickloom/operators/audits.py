"""Data quality audits: duplicate deliveries, late data, ingestion lag and row count reconciliation across layers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    percentile_approx,
    timestamp_millis,
    when,
    xxhash64,
)

from tickloom.clock import MILLISECOND
from tickloom.functions.epoch import time_bucket, utc_date
from tickloom.operators.percentiles import APPROXIMATE_ACCURACY
from tickloom.operators.salting import compute_salt_counts, salted_join
from tickloom.operators.tallies import combine_counts
from tickloom.operators.trades import (
    validate_latest_versions,
    lag_ms,
    filter_valid_timestamps,
    to_typed_trades,
)
from tickloom.operators.windows import with_running_aggregate
from tickloom.sources.inputs import BRONZE_TRADES

# 2**16 HyperLogLog registers give a standard error of 0.4% at 64 KB per sketch.
_SKETCH_BITS = 16


def find_redeliveries(bronze: DataFrame) -> DataFrame:
    """Return trades delivered more than once, with their delivery count, version count and ingestion time range."""
    version_columns = [
        column for column in BRONZE_TRADES.columns if column != "ingested_at"
    ]
    first_ms = F.min("first_ms")
    last_ms = F.max("last_ms")
    return (
        bronze.filter("trade_id IS NOT NULL")
        .groupBy(*version_columns)
        .agg(
            count("*").alias("deliveries"),
            F.min("ingested_at").alias("first_ms"),
            F.max("ingested_at").alias("last_ms"),
        )
        .groupBy("trade_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("versions"),
            first_ms.alias("first_ingested_ms"),
            last_ms.alias("last_ingested_ms"),
            (last_ms - first_ms > timedelta(minutes=5) // MILLISECOND).alias(
                "over_five_minutes"
            ),
        )
        .filter("deliveries > 1")
    )


def daily_redelivery_rate(bronze: DataFrame) -> DataFrame:
    """Estimate the daily percentage of duplicate deliveries. Only HLL sketches are shuffled, not trade IDs."""
    delivery_count = count("*")
    hll_estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("trade_id"), _SKETCH_BITS)
    )
    distinct_count = least(hll_estimate, delivery_count)
    return (
        bronze.filter("trade_id IS NOT NULL")
        .groupBy(utc_date(timestamp_millis("ingested_at")).alias("ingest_date"))
        .agg(
            delivery_count.alias("deliveries"),
            distinct_count.alias("distinct_trades"),
            ((delivery_count - distinct_count) / delivery_count * 100).alias(
                "redelivery_pct"
            ),
        )
    )


def daily_lag_percentiles(trades: DataFrame) -> DataFrame:
    """Summarize daily ingestion lag across all symbols: exact min and max, and approximate p50, p95 and p99."""
    percentiles = (50, 95, 99)
    lag_quantiles = percentile_approx(
        lag_ms(), [p / 100 for p in percentiles], APPROXIMATE_ACCURACY
    )
    return trades.groupBy(utc_date("ingested_ts").alias("ingest_date")).agg(
        count("*").alias("trades"),
        F.min(lag_ms()).alias("min_lag_ms"),
        *(
            lag_quantiles[index].alias(f"p{p}_lag_ms")
            for index, p in enumerate(percentiles)
        ),
        F.max(lag_ms()).alias("max_lag_ms"),
    )


def reconcile_layers(bronze: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile bronze row counts against `bars` per symbol and trade date.

    Each row has a null ID, is superseded by another version, is the latest but invalid, or reaches silver. Rows with
    out-of-range timestamps are invalid and may have a null date. The layers match when `bar_trades` equals
    `silver_rows`.
    """
    has_id = col("trade_id").isNotNull()
    is_valid = col("is_valid")
    bronze_aggs = {
        "bronze_rows": count("*"),
        "null_id_rows": count_if(~has_id),
        "untimed_rows": count_if(has_id & (isnull("trade_ts") | isnull("ingested_ts"))),
    }
    typed_trades = to_typed_trades(bronze).withColumn(
        "trade_date", utc_date("trade_ts")
    )
    latest_versions = validate_latest_versions(bronze.filter(has_id)).withColumn(
        "trade_date", utc_date("trade_ts")
    )
    dated_bars = bars.withColumn("trade_date", utc_date("window_start"))
    counts = combine_counts(
        ["symbol", "trade_date"],
        (typed_trades, bronze_aggs),
        (
            latest_versions,
            {"invalid_rows": count_if(~is_valid), "silver_rows": count_if(is_valid)},
        ),
        (dated_bars, {"bar_count": count("*"), "bar_trades": F.sum("trade_count")}),
    )
    return counts.selectExpr(
        "symbol",
        "trade_date",
        "bronze_rows",
        "null_id_rows",
        "bronze_rows - null_id_rows - untimed_rows - invalid_rows - silver_rows AS superseded_rows",
        "untimed_rows + invalid_rows AS invalid_rows",
        "silver_rows",
        "bar_count",
        "bar_trades",
    )


def _with_refresh_ts(bronze: DataFrame, interval: timedelta) -> DataFrame:
    return filter_valid_timestamps(bronze).withColumn(
        "refresh_ts", time_bucket(timestamp_millis("ingested_at"), interval)
    )


def summarize_refreshes(bronze: DataFrame, interval: timedelta) -> DataFrame:
    """Return the row count and latest trade time for each non-empty scheduled refresh."""
    refreshes = _with_refresh_ts(bronze, interval).groupBy("refresh_ts")
    return refreshes.agg(
        count("*").alias("row_count"), F.max("trade_time").alias("newest_ms")
    )


def compute_refresh_watermarks(refreshes: DataFrame, delay: timedelta) -> DataFrame:
    """Compute the starting watermark for each refresh from `summarize_refreshes`; it is null for the first."""
    running_max = with_running_aggregate(
        refreshes,
        [],
        "refresh_ts",
        "seen_ms",
        F.max,
        "newest_ms",
        include_current=False,
    )
    watermark = col("seen_ms") - delay // MILLISECOND
    return running_max.select(
        "refresh_ts", "row_count", watermark.alias("watermark_ms")
    )


def count_late_data_drops(
    bronze: DataFrame, watermarks: DataFrame, interval: timedelta
) -> DataFrame:
    """Count the late rows each refresh would drop and the trades that would be permanently lost.

    The counts are added to `watermarks`, the output of `compute_refresh_watermarks`. A trade is lost if all its
    deliveries are late, and is attributed to the refresh of its first delivery.
    """
    lateness = col("watermark_ms") - col("trade_time")
    # Salt the join to handle skew: a backfill can load much of the table in one refresh.
    salt_counts = compute_salt_counts(watermarks, ["refresh_ts"], "row_count")
    joined = salted_join(
        _with_refresh_ts(bronze, interval),
        watermarks.drop("row_count"),
        ["refresh_ts"],
        lanes=salt_counts,
    )
    row_lateness = joined.select(
        "refresh_ts", "trade_id", when(lateness >= 0, lateness).alias("lateness_ms")
    )
    late_stats = row_lateness.groupBy("refresh_ts").agg(
        count("lateness_ms").alias("late_rows"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )
    lost_counts = (
        row_lateness.filter("trade_id IS NOT NULL")
        .groupBy("trade_id")
        .agg(
            F.min("refresh_ts").alias("refresh_ts"),
            every(isnotnull("lateness_ms")).alias("is_lost"),
        )
        .filter("is_lost")
        .groupBy("refresh_ts")
        .agg(count("*").alias("lost_trades"))
    )
    return (
        watermarks.join(late_stats, "refresh_ts")
        .join(lost_counts, "refresh_ts", "left")
        .fillna({"lost_trades": 0})
    )
