"""Time series window functions that avoid processing an entire series in one task.

A window partitioned only by symbol would sort the busiest symbol's full history in a single partition. These
helpers split each series into time blocks and carry only the required data across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    sequence,
    unix_seconds,
    when,
)

from tickloom.clock import DAY, SECOND
from tickloom.functions.epoch import period_index

# With four spans per block, a quarter of the rows are replicated to the next block.
_SPANS_PER_BLOCK = 4


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    span: timedelta,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    include_current: bool = True,
) -> DataFrame:
    """Add the columns from `build_columns`, evaluated per series over a trailing time range of length `span`."""
    span_seconds = span // SECOND
    block_seconds = max(span_seconds, 1) * _SPANS_PER_BLOCK
    epoch_seconds = unix_seconds(time_column)
    source_block = floor(epoch_seconds / block_seconds)
    last_block = floor((epoch_seconds + span_seconds) / block_seconds)
    window = Window.partitionBy(*keys, "_block").orderBy(epoch_seconds)
    return (
        df.withColumn("_home", source_block)
        .withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumns(
            dict(
                build_columns(
                    window.rangeBetween(-span_seconds, 0 if include_current else -1)
                )
            )
        )
        .filter("_block = _home")
        .drop("_block", "_home")
    )


def with_next_time(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
    block: timedelta,
) -> DataFrame:
    """Add the timestamp of the next row in the series as `output_column`. Timestamps must be unique per series.

    The next row is first looked up within each block. Only each block's first and last rows then go into a
    shared window partition, where a block's last row is followed by the first row of the next block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_column)
    is_interior = (
        lag(time_column).over(block_window).isNotNull()
        & lead(time_column).over(block_window).isNotNull()
    )
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy(time_column)
    return (
        df.withColumn("_block", period_index(time_column, block))
        .withColumns(
            {
                output_column: lead(time_column).over(block_window),
                "_inner_block": when(is_interior, col("_block")),
            }
        )
        .withColumn(
            output_column,
            coalesce(output_column, lead(time_column).over(boundary_window)),
        )
        .drop("_block", "_inner_block")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
    aggregate: Callable[[str], Column],
    value_column: str,
    include_current: bool = True,
) -> DataFrame:
    """Add the running sum, minimum or maximum of `value_column` from the start of each series as `output_column`.

    Each day starts with a seed row holding the aggregate of all prior days, so the only window over an entire
    series processes one row per day. `df` is read twice, and its timestamps must be unique per series.
    """
    bucketed_df = df.withColumn("_day", period_index(time_column, DAY))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        bucketed_df.groupBy(*keys, "_day")
        .agg(aggregate(value_column).alias(value_column))
        .withColumn(value_column, aggregate(value_column).over(prior_days_window))
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy(asc_nulls_first(time_column))
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    return (
        bucketed_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(output_column, aggregate(value_column).over(running_window))
        .filter(col(time_column).isNotNull())
        .drop("_day")
    )
