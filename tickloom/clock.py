"""Time arithmetic for the `as_of` timestamps used in place of the wall clock.

Job results never depend on the current time, so every run is reproducible. Lookbacks are
resolved here to literal timestamps, which lets Spark push the filters down to the scan.
"""

from datetime import UTC, datetime, timedelta

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def floor_to(moment: datetime, interval: timedelta) -> datetime:
    """Return the start of the epoch-aligned bucket that contains `moment`."""
    return EPOCH + (to_utc(moment) - EPOCH) // interval * interval


def ceil_to(moment: datetime, interval: timedelta) -> datetime:
    """Return the first epoch-aligned bucket boundary at or after `moment`."""
    return EPOCH - (EPOCH - to_utc(moment)) // interval * interval


def to_millis(moment: datetime) -> int:
    """Convert `moment` to epoch milliseconds, rounding up."""
    return (ceil_to(moment, MILLISECOND) - EPOCH) // MILLISECOND


def get_lookback_start(as_of: datetime, days: int) -> datetime:
    """Return midnight UTC on the date `days` days before `as_of`, so the lookback spans `days` + 1 dates."""
    return floor_to(as_of, DAY) - days * DAY
