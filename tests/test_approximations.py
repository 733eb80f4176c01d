"""Test that approximate queries stay within their error bounds, even when groups exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right

import pytest

from tests.compare import select, to_dicts
from tests.rows import DAYS, make_bronze_row, append_rows
from tickloom.queries.audits import lag_percentiles_approx, redelivery_rate_approx
from tickloom.queries.seasonality import trade_value_percentiles_approx
from tickloom.sources.inputs import BRONZE_TRADES


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(9)
    folder = str(tmp_path_factory.mktemp("crowded"))

    def make_random_row():
        trade_id = str(rng.randrange(200_000))
        lag_ms = int(rng.paretovariate(1) * 100) - 150
        return make_bronze_row(
            trade_id, rng.randrange(2 * DAYS), rng.lognormvariate(3, 2), lag_ms
        )

    for _ in range(3):
        append_rows(folder, BRONZE_TRADES, [make_random_row() for _ in range(40_000)])
    return folder


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_percentile(value, sorted_values, percentile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = percentile / 100 * len(sorted_values)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{value} is not one of the values"
    assert min_rank <= target_rank + tolerance and max_rank >= target_rank - tolerance


def test_distinct_trades_are_estimated_within_three_percent(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT ingested_ts::DATE AS ingest_date, count(*) AS deliveries, count(DISTINCT trade_id) AS ids
           FROM deliveries WHERE trade_id IS NOT NULL GROUP BY ALL ORDER BY ingest_date""",
    )
    estimates = to_dicts(redelivery_rate_approx(spark, data_dir).orderBy("ingest_date"))
    for actual, expected in zip(estimates, exact_rows, strict=True):
        assert (actual["ingest_date"], actual["deliveries"]) == (
            expected["ingest_date"],
            expected["deliveries"],
        )
        assert 1 <= actual["distinct_trades"] <= actual["deliveries"]
        assert actual["distinct_trades"] == pytest.approx(
            expected["ids"], rel=0.03, abs=3
        )
        assert actual["redelivery_pct"] == pytest.approx(
            100 - actual["distinct_trades"] / actual["deliveries"] * 100
        )


def test_lag_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT ingested_ts::DATE AS ingest_date, list_sort(list(ingested_at - trade_time)) AS lags
           FROM clean_trades GROUP BY ALL ORDER BY ingest_date""",
    )
    estimates = to_dicts(lag_percentiles_approx(spark, data_dir).orderBy("ingest_date"))
    for actual, expected in zip(estimates, exact_rows, strict=True):
        lags = expected["lags"]
        assert actual["ingest_date"] == expected["ingest_date"]
        assert (actual["trades"], actual["min_lag_ms"], actual["max_lag_ms"]) == (
            len(lags),
            lags[0],
            lags[-1],
        )
        for percentile in (50, 95, 99):
            assert_near_percentile(actual[f"p{percentile}_lag_ms"], lags, percentile)


def test_trade_value_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT symbol, ['Asia', 'Europa', 'Americas'][hour(ts) // 8 + 1] AS market_session,
                  list_sort(list(value)) AS ordered
           FROM clean_trades GROUP BY ALL ORDER BY symbol, market_session""",
    )
    estimates = to_dicts(
        trade_value_percentiles_approx(spark, data_dir).orderBy(
            "symbol", "market_session"
        )
    )
    for actual, expected in zip(estimates, exact_rows, strict=True):
        assert (actual["symbol"], actual["market_session"]) == (
            expected["symbol"],
            expected["market_session"],
        )
        assert (actual["trades"], actual["max_value"]) == (
            len(expected["ordered"]),
            expected["ordered"][-1],
        )
        for percentile in (50, 90, 99):
            assert_near_percentile(
                actual[f"p{percentile}_value"], expected["ordered"], percentile
            )
