import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, select, to_dicts, to_tuples
from tests.rows import (
    DAYS,
    HOURS,
    MINUTES,
    time_at,
    create_bars_df,
    make_bronze_row,
    create_df,
    append_rows,
)
from tickloom.clock import DAY, HOUR, MINUTE
from tickloom.forecasting.backtest import backtest_trend, walk_forward
from tickloom.forecasting.forecast import forecast
from tickloom.forecasting.models import MODELS, z_score
from tickloom.forecasting.smoothing import fit_smoothing
from tickloom.plans.gold import ForecastSettings, write_forecast
from tickloom.queries import layers, models
from tickloom.queries.defaults import AS_OF
from tickloom.sources.inputs import BRONZE_TRADES
from tickloom.sources.table import Table

SERIES = Table("series", {"ds": "timestamp", "symbol": "string", "y": "double"})
Z_95 = 1.959963984540054


def generate_random_walk(symbol, days, mean_gap_minutes, bounce=0.0):
    """Generate an irregularly sampled geometric random walk with optional bid-ask bounce noise."""
    rng = random.Random(symbol)
    minute = 0
    log_price = 5.0
    rows = []
    while minute < days * 1440:
        rows.append(
            (
                time_at(minute * MINUTES),
                symbol,
                math.exp(log_price + rng.choice([-bounce, bounce])),
            )
        )
        gap = rng.randint(1, 2 * mean_gap_minutes - 1)
        minute = minute + gap
        log_price = log_price + rng.gauss(0, 0.0005 * gap**0.5)
    return rows


def read_closes_by_symbol(data_dir, source_sql):
    series = defaultdict(list)
    for row in select(data_dir, f"SELECT * FROM ({source_sql}) ORDER BY ds"):
        series[row["symbol"]].append((row["ds"], row["y"]))
    return series


def compute_reference_geometric_walk(points, forecast_times):
    """Compute the default model's forecasts and bounds from (time, price) points in plain Python."""
    hourly_groups = (
        list(group)
        for _, group in groupby(points, lambda point: point[0].replace(minute=0))
    )
    open_close_prices = [
        price for group in hourly_groups for _, price in (group[0], group[-1])
    ]
    (first_time, first_price), (last_time, last_price) = points[0], points[-1]
    realized_variance = sum(
        math.log(current / previous) ** 2
        for previous, current in pairwise(open_close_prices)
    )
    log_return = math.log(last_price / first_price)
    shrunk_log_return = log_return and log_return**3 / (
        log_return**2 + 4 * realized_variance
    )
    prices = (
        last_price
        * math.exp(shrunk_log_return * ((time - last_time) / (time - first_time)))
        for time in forecast_times
    )
    interval_factors = (
        math.exp(
            Z_95
            * math.sqrt(
                realized_variance * ((time - last_time) / (last_time - first_time))
            )
        )
        for time in forecast_times
    )
    return [
        (price, price / factor, price * factor)
        for price, factor in zip(prices, interval_factors)
    ]


def compute_reference_smoothing(values, alpha):
    level, sum_squared_errors = values[0], 0.0
    for value in values[1:]:
        sum_squared_errors += (value - level) ** 2
        level += alpha * (value - level)
    return math.sqrt(sum_squared_errors / (len(values) - 1)), level


@pytest.mark.parametrize("model", ["linear_trend", "drift_walk"])
def test_forecast_extrapolates_linear_series(spark, model):
    series_df = create_df(
        spark,
        SERIES,
        [(time_at(minute * MINUTES), "AAA", 10.0 + 2 * minute) for minute in (0, 1, 5)],
    )
    expected = [
        (time_at(minute * MINUTES), "AAA", *[10 + 2 * minute] * 3) for minute in (6, 7)
    ]
    result_df = forecast(series_df, time_at(8 * MINUTES), MODELS[model])
    assert_rows_equal(
        result_df.withColumns(
            {bound: F.round(bound, 4) for bound in ("y_lower", "y_upper")}
        ),
        expected,
    )


@pytest.mark.parametrize("model", MODELS)
def test_forecast_of_constant_series_is_exact(spark, model):
    series_df = create_df(
        spark, SERIES, [(time_at(step * 7 * HOURS), "AAA", 0.1) for step in range(30)]
    ).repartition(4)
    result_df = forecast(series_df, time_at(10 * DAYS), MODELS[model], step=HOUR)
    assert {row[2:] for row in to_tuples(result_df)} == {(0.1, 0.1, 0.1)}


@pytest.mark.parametrize("model", MODELS)
def test_forecast_fits_series_independently_and_skips_short_or_past_horizon_series(
    spark, model
):
    valid_rows = generate_random_walk("AAA", 2, 30)
    skipped_rows = [
        *generate_random_walk("PAST THE END", 4, 30),
        *generate_random_walk("SHORT", 1, 30)[:2],
        (time_at(DAYS), "SHORT", None),
    ]
    single_series_df, multi_series_df = (
        forecast(create_df(spark, SERIES, rows), time_at(3 * DAYS), MODELS[model])
        for rows in (valid_rows, valid_rows + skipped_rows)
    )
    assert_rows_equal(multi_series_df, single_series_df)
    widths = [
        row["y_upper"] - row["y_lower"]
        for row in to_dicts(single_series_df.orderBy("ds"))
    ]
    assert widths[0] > 0 and widths == sorted(widths)


def test_forecast_accepts_custom_time_value_and_group_columns(spark):
    table = Table(
        "load",
        {"site": "string", "rack": "int", "seen": "timestamp", "watts": "bigint"},
    )
    series_df = create_df(
        spark,
        table,
        [
            ("x", rack, time_at(second), 5 * rack)
            for rack in (1, 2)
            for second in (0, 7, 20)
        ],
    )
    column_kwargs = {
        "time_col": "seen",
        "value_col": "watts",
        "group_cols": ["site", "rack"],
    }
    result_df = forecast(
        series_df,
        time_at(31),
        MODELS["drift_walk"],
        step=timedelta(seconds=10),
        **column_kwargs,
    )
    assert_rows_equal(
        result_df.select("seen", "rack", "y_forecast"),
        [(time_at(30), 1, 5), (time_at(30), 2, 10)],
    )


def test_bounds_stay_finite_under_extreme_volatility(spark):
    series_df = create_df(
        spark,
        SERIES,
        [
            (time_at(step * MINUTES), "AAA", y)
            for step, y in enumerate([1e-9, 1.0, 1e12])
        ],
    )
    rows = to_tuples(
        forecast(series_df, time_at(14 * DAYS), MODELS["geometric_walk"], step=DAY)
    )
    assert rows and all(
        0 <= lower <= point <= upper < math.inf for _, _, point, lower, upper in rows
    )


def test_z_score_returns_normal_quantile_for_interval_width():
    assert z_score(0.95) == pytest.approx(Z_95, abs=1e-14)
    with pytest.raises(ValueError):
        z_score(95)


def test_stored_forecast_matches_reference_implementation(spark, data_dir):
    expected = []
    end = AS_OF.replace(tzinfo=None) + 2 * HOUR
    for symbol, points in read_closes_by_symbol(data_dir, "FROM training").items():
        if len(points) >= 3:
            times = [
                points[-1][0] + step * MINUTE
                for step in range(1, (end - points[-1][0]) // MINUTE)
            ]
            expected += [
                (time, symbol, *values)
                for time, values in zip(
                    times, compute_reference_geometric_walk(points, times)
                )
            ]
    assert_rows_equal(layers.gold_price_forecast(spark, data_dir), expected)


def test_write_forecast_overwrites_stored_forecast(spark, folder):
    bars_df = create_bars_df(
        spark, [make_bronze_row(str(day), day * DAYS, 100.0 + day) for day in range(5)]
    )
    write_forecast(bars_df, folder, time_at(4 * DAYS))
    settings = ForecastSettings(
        training_days=2, horizon=2 * DAY, model="drift_walk", step=DAY
    )
    stored_df = write_forecast(bars_df, folder, time_at(4 * DAYS), settings)
    assert_rows_equal(
        stored_df.select("ds", "y_forecast", "issued_at"),
        [(time_at(5 * DAYS), 105, time_at(4 * DAYS))],
    )


def test_smoothing_by_day_matches_single_pass_reference(spark, data_dir):
    series = read_closes_by_symbol(data_dir, "FROM training")
    fits = to_dicts(models.forecast_exp_smoothing(spark, data_dir))
    assert {fit["symbol"] for fit in fits} == {
        symbol for symbol, points in series.items() if len(points) >= 3
    }
    for fit in fits:
        times, values = zip(*series[fit["symbol"]])
        min_rmse = min(
            compute_reference_smoothing(values, step / 100)[0] for step in range(1, 101)
        )
        assert (fit["points"], fit["last_bar_ts"]) == (len(times), times[-1])
        assert (fit["rmse"], fit["y_forecast"]) == pytest.approx(
            compute_reference_smoothing(values, fit["alpha"]), rel=1e-9
        )
        assert fit["rmse"] == pytest.approx(min_rmse, rel=1e-9)


def test_smoothing_tracks_trend_ignores_noise_and_preserves_constant(spark):
    value_fns = {
        "TREND": float,
        "NOISE": lambda step: 50.0 + (step and (-1) ** step),
        "FLAT": lambda step: 0.1,
    }
    rows = [
        (time_at(step * HOURS), symbol, value_fn(step))
        for symbol, value_fn in value_fns.items()
        for step in range(100)
    ]
    fits = {
        fit["symbol"]: fit
        for fit in to_dicts(fit_smoothing(create_df(spark, SERIES, rows)))
    }
    assert (fits["TREND"]["alpha"], fits["NOISE"]["alpha"]) == (1.0, 0.01)
    assert (fits["FLAT"]["rmse"], fits["FLAT"]["y_forecast"]) == (0.0, 0.1)


def test_backtest_trains_before_cutoff_and_evaluates_within_horizon(spark):
    linear_rows = [
        (time_at(hour * HOURS), "LINE", 100.0 + hour) for hour in (24, 30, 71, 72, 73)
    ]
    out_of_range_rows = [
        (time_at(24 * HOURS - MINUTES), "LINE", 5.0),
        (time_at(74 * HOURS), "LINE", 5.0),
    ]
    constant_rows = [(time, "FLAT", 0.1) for time, _, _ in linear_rows]
    result_df = backtest_trend(
        create_df(spark, SERIES, linear_rows + out_of_range_rows + constant_rows),
        training_days=2,
        horizon=2 * HOUR,
    )
    assert_rows_equal(
        result_df,
        [
            ("LINE", time_at(3 * DAYS), 3, 2, 0, 0, 1.5),
            ("FLAT", time_at(3 * DAYS), 3, 2, 0, 0, 0),
        ],
    )
    assert to_tuples(result_df.filter("symbol = 'FLAT'").select("mae")) == [(0.0,)]


def test_walk_forward_matches_refitting_at_each_midnight(spark, data_dir):
    expected = []
    source_sql = "SELECT window_start AS ds, symbol, close_price AS y FROM bars"
    for symbol, points in read_closes_by_symbol(data_dir, source_sql).items():
        for time, actual in points:
            cutoff = time.replace(hour=0, minute=0)
            training_points = [
                point for point in points if cutoff - 14 * DAY <= point[0] < cutoff
            ]
            if len(training_points) >= 30:
                expected.append(
                    (
                        symbol,
                        time,
                        cutoff,
                        len(training_points),
                        actual,
                        *compute_reference_geometric_walk(training_points, [time])[0],
                    )
                )
    assert expected
    assert_rows_equal(models.forecast_walk_forward(spark, data_dir), expected)


def test_calibration_scores_walk_forward_rows_by_horizon(spark, folder):
    walk = generate_random_walk("AAA", 5, 20) + [
        (time_at(day * DAYS), "AAA", 150.0) for day in range(5)
    ]
    rows = [
        make_bronze_row(str(i), (time - time_at(0)).total_seconds(), y)
        for i, (time, _, y) in enumerate(walk)
    ]
    append_rows(
        folder,
        BRONZE_TRADES,
        [
            *rows,
            *rows[:9],
            make_bronze_row(None, DAYS),
            make_bronze_row("void", DAYS, None),
        ],
    )
    scores = defaultdict(list)
    for row in to_dicts(models.forecast_walk_forward(spark, folder)):
        hours = (row["ds"] - row["cutoff_ts"]) / HOUR
        bucket = (
            "0-1h"
            if hours <= 1
            else "1-4h" if hours <= 4 else "4-12h" if hours <= 12 else "12-24h"
        )
        is_covered = row["y_lower"] <= row["actual"] <= row["y_upper"]
        scores[bucket].append(
            (abs(row["y_forecast"] / row["actual"] - 1) * 100, is_covered * 100.0)
        )
    expected = [
        (bucket, len(pairs), *map(fmean, zip(*pairs)))
        for bucket, pairs in scores.items()
    ]
    assert_rows_equal(models.forecast_calibration(spark, folder), expected)


@pytest.mark.parametrize("bounce", [0.0, 0.001])
def test_prediction_intervals_are_calibrated_on_out_of_sample_random_walks(
    spark, bounce
):
    rows = [
        row for i in range(20) for row in generate_random_walk(f"S{i}", 20, 3, bounce)
    ]
    backtest_df = walk_forward(
        create_df(spark, SERIES, rows), training_days=14, min_points=1000, width=0.95
    )
    assert (
        0.92
        < backtest_df.selectExpr(
            "avg(int(actual BETWEEN y_lower AND y_upper))"
        ).first()[0]
        < 0.98
    )


def test_prediction_intervals_are_calibrated_on_sample_prices(spark, larger_sample_dir):
    horizons = to_dicts(models.forecast_calibration(spark, larger_sample_dir))
    assert [row["horizon_bucket"] for row in horizons] == [
        "0-1h",
        "1-4h",
        "4-12h",
        "12-24h",
    ]
    assert all(
        88 < row["coverage_pct"] < 99.5 for row in horizons if row["points"] >= 1000
    )
    assert (
        sum(row["points"] for row in horizons)
        == models.forecast_walk_forward(spark, larger_sample_dir).count()
    )
