"""Percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

# The rank error of an approximate percentile is at most 1 / accuracy of the group's row count.
APPROXIMATE_ACCURACY = 5000
# A bin holds at most 2**20 distinct values, and a century of milliseconds fits in 3 million bins.
_BIN_BITS = 20


def exact_percentile(
    counts_df: DataFrame, keys: Sequence[str], percent: int
) -> DataFrame:
    """Return each group's nearest-rank percentile: the smallest value with at least `percent`% of rows at or below it.

    `counts_df` has one row per group and integer `value`, with its number of `occurrences`. The result has
    the group's row count (`total`), `percentile` and maximum value (`greatest`).

    Spark's built-in exact percentile collects a group's distinct values in one buffer. This instead uses a coarse
    histogram to find the bin containing the target rank, and sorts only that bin.
    """
    cumulative_count = col("reached")
    rank = col("rank")
    preceding_count = cumulative_count - col("occurrences")
    contains_rank = (preceding_count < rank) & (rank <= cumulative_count)

    binned_df = counts_df.withColumn("bin", shiftright("value", _BIN_BITS))
    group_window = Window.partitionBy(*keys)
    target_bins_df = (
        binned_df.groupBy(*keys, "bin")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.max("value").alias("greatest")
        )
        .withColumns(
            {
                "reached": F.sum("occurrences").over(group_window.orderBy("bin")),
                "total": F.sum("occurrences").over(group_window),
                "greatest": F.max("greatest").over(group_window),
            }
        )
        .withColumn("rank", expr(f"greatest((total * {percent:d} + 99) DIV 100, 1)"))
        .filter(contains_rank)
        .select(
            *keys, "bin", "total", "greatest", (rank - preceding_count).alias("rank")
        )
    )
    return (
        binned_df.join(target_bins_df, [*keys, "bin"])
        .withColumn(
            "reached",
            F.sum("occurrences").over(
                Window.partitionBy(*keys, "bin").orderBy("value")
            ),
        )
        .filter(contains_rank)
        .select(*keys, "total", col("value").alias("percentile"), "greatest")
    )
