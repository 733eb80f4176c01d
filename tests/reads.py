"""Test helpers for tracking the rows Spark actually computes and the RDDs it caches."""

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing `counter` each time one is computed. Also supports streaming."""

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_cached_rdd_ids(spark: SparkSession) -> set[int]:
    """Return the IDs of all currently persisted RDDs."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())
