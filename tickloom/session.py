"""Helpers for creating a Spark session and temporarily applying config defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_OPTIONS = {
    # Capturing the Python call site of each column dominates the time spent building a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session whose time zone defaults to UTC.

    Results do not depend on the session config, so any other session also works. If `master` is omitted, the
    master passed to spark-submit is used.
    """
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULT_OPTIONS, **(options or {})}).getOrCreate()
    _set_missing_options(spark, get_local_mode_options(spark))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_local_mode_options(spark: SparkSession) -> dict[str, str]:
    """Return local-mode overrides for Spark's cluster-oriented defaults, or an empty dict on a cluster."""
    if not is_local_mode(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


@contextmanager
def defaults_applied(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `options` that are not already set on the session."""
    applied_keys = _set_missing_options(spark, options)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing_options(spark: SparkSession, options: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    return missing_keys
