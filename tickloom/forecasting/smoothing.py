"""Simple exponential smoothing, with a grid search for each series' smoothing factor (alpha).

Smoothing is sequential but linear: if a day starts from a level that is `d` higher, its i-th error is
`d * (1 - alpha)**i` lower. So days are smoothed independently, each from its own first value and for all
alphas at once, and the daily summaries are then combined using that exact correction.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    greatest,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tickloom.clock import DAY
from tickloom.forecasting.forecast import MIN_POINTS
from tickloom.functions.epoch import period_index

# Pickle the UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The candidate alphas are 1 / GRID_SIZE, 2 / GRID_SIZE, ..., 1.
GRID_SIZE = 100
_DAILY_SUMMARY_SCHEMA = (
    "level array<double>, squares array<double>, decayed array<double>"
)


def _compute_daily_summaries(days: pd.Series) -> pd.DataFrame:
    """Compute the final level, sum of squared errors and decay-weighted error sum for each day and alpha."""
    alphas = np.arange(1, GRID_SIZE + 1) / GRID_SIZE
    lengths = days.map(len).to_numpy()
    values = np.concatenate(days.to_list())
    # Sort by descending length so that the days still active at each step form a prefix.
    sort_order = np.argsort(-lengths)
    starts = (np.cumsum(lengths) - lengths)[sort_order]

    level = np.repeat(values[starts, None], GRID_SIZE, axis=1)
    sse = np.zeros_like(level)
    decayed_errors = np.zeros_like(level)
    for step in range(lengths.max()):
        num_active = np.count_nonzero(lengths > step)
        errors = values[starts[:num_active] + step, None] - level[:num_active]
        sse[:num_active] += errors * errors
        decayed_errors[:num_active] += errors * (1 - alphas) ** step
        level[:num_active] += alphas * errors

    inverse_order = np.argsort(sort_order)
    summary = {"level": level, "squares": sse, "decayed": decayed_errors}
    return pd.DataFrame(
        {name: list(matrix[inverse_order]) for name, matrix in summary.items()}
    )


def _combine_daily_summaries(days: Column, grid_index: Column) -> Column:
    """Combine daily summaries into the sum of squared errors, alpha and final level for one grid index."""
    alpha = (grid_index + 1) / GRID_SIZE
    decay_factor = 1 - alpha

    def add_day(acc: Column, day: Column) -> Column:
        shift = acc["level"] - day["first_y"]
        decay = decay_factor ** day["points"]
        summary = day["summary"]
        squared_decays = (1 - decay * decay) / (1 - decay_factor * decay_factor)
        correction = shift * (
            shift * squared_decays - 2 * summary["decayed"][grid_index]
        )
        return struct(
            (acc["squares"] + summary["squares"][grid_index] + correction).alias(
                "squares"
            ),
            alpha.alias("alpha"),
            (summary["level"][grid_index] + shift * decay).alias("level"),
        )

    initial = struct(
        lit(0.0).alias("squares"),
        alpha.alias("alpha"),
        days[0]["first_y"].alias("level"),
    )
    return aggregate(days, initial, add_day)


def fit_smoothing(series: DataFrame) -> DataFrame:
    """Return the best alpha, its one-step RMSE and the next forecast for each symbol of a minute series.

    Values are processed in time order, ignoring gaps. Symbols with fewer than three points are omitted.
    """
    values = sort_array(collect_list(struct("ds", "y")))["y"]
    days = series.groupBy("symbol", period_index("ds", DAY).alias("day")).agg(
        count("*").alias("points"), F.max("ds").alias("last_ds"), values.alias("values")
    )
    daily_summaries = days.withColumns(
        {
            "first_y": col("values")[0],
            "summary": pandas_udf(_compute_daily_summaries, _DAILY_SUMMARY_SCHEMA)(
                "values"
            ),
        }
    )
    symbol_summaries = daily_summaries.groupBy("symbol").agg(
        F.sum("points").alias("points"),
        F.max("last_ds").alias("last_bar_ts"),
        sort_array(collect_list(struct("day", "points", "first_y", "summary"))).alias(
            "days"
        ),
    )
    grid = sequence(lit(0), lit(GRID_SIZE - 1))
    best_fit = array_min(
        transform(
            grid, lambda grid_index: _combine_daily_summaries(col("days"), grid_index)
        )
    )
    rmse = sqrt(greatest("best.squares", lit(0.0)) / (col("points") - 1))
    fitted = symbol_summaries.where(col("points") >= MIN_POINTS).withColumn(
        "best", best_fit
    )
    return fitted.select(
        "symbol",
        "points",
        "last_bar_ts",
        "best.alpha",
        rmse.alias("rmse"),
        col("best.level").alias("y_forecast"),
    )
