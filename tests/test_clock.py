from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from tests.compare import assert_rows_equal
from tickloom.clock import (
    HOUR,
    MINUTE,
    ceil_to,
    get_lookback_start,
    floor_to,
    to_millis,
)
from tickloom.functions import epoch
from tickloom.metrics.intraday import HOUR_OF_DAY, MARKET_SESSION

SAMPLE_TIMESTAMP = datetime(2024, 1, 31, 23, 47, tzinfo=UTC)


def test_rounding_preserves_aligned_timestamps():
    boundary = SAMPLE_TIMESTAMP.replace(minute=45)
    assert (
        floor_to(SAMPLE_TIMESTAMP, 15 * MINUTE)
        == ceil_to(boundary, 15 * MINUTE)
        == boundary
    )
    assert ceil_to(SAMPLE_TIMESTAMP, 5 * MINUTE) == SAMPLE_TIMESTAMP.replace(minute=50)
    assert to_millis(datetime(1970, 1, 1, microsecond=1001)) == 2


@pytest.mark.parametrize(
    "moment",
    [
        SAMPLE_TIMESTAMP.replace(tzinfo=None),
        SAMPLE_TIMESTAMP.astimezone(timezone(9 * HOUR)),
    ],
)
def test_lookback_start_uses_utc_date(moment):
    assert get_lookback_start(moment, 7) == datetime(2024, 1, 24, tzinfo=UTC)


def test_calendar_columns_ignore_session_time_zone(spark):
    timestamp_col = epoch.timestamp_literal(SAMPLE_TIMESTAMP)
    columns = [
        epoch.utc_date(timestamp_col),
        HOUR_OF_DAY.column,
        MARKET_SESSION.column,
        epoch.time_bucket(timestamp_col, 4 * HOUR),
    ]
    expected = [(date(2024, 1, 31), 23, "Americas", datetime(2024, 1, 31, 20))]
    assert_rows_equal(
        spark.range(1).withColumn("window_start", timestamp_col).select(columns),
        expected,
    )


def test_time_bucket_rejects_subsecond_width():
    with pytest.raises(ValueError):
        epoch.time_bucket("ts", timedelta(milliseconds=500))
