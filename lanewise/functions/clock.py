"""UTC time buckets and differences, computed from epoch values to be independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Half-open time interval: [start, end).
Period = tuple[datetime, datetime]

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC, treating naive datetimes as UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def date_of(dt: datetime) -> date:
    """Return the UTC date of `dt`."""
    return as_utc(dt).date()


def datetime_to_bucket(dt: datetime, width: timedelta) -> int:
    """Return the index of the bucket containing `dt`, consistent with `bucket_number`."""
    return (as_utc(dt) - _EPOCH) // width


def bucket_to_datetime(index: int, width: timedelta) -> datetime:
    """Return the start of bucket `index`, clamped to Python's datetime range."""
    return (
        _EPOCH
        + min(
            max(index, datetime_to_bucket(datetime.min, width)),
            datetime_to_bucket(datetime.max, width),
        )
        * width
    )


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_lit(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return F.lit(as_utc(dt))


def bucket_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the bucket containing `timestamp`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def bucket_start(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of bucket `index`."""
    return F.timestamp_micros(index.cast("bigint") * to_micros(width))


def floor_to_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Round `timestamp` down to the start of its UTC bucket."""
    return bucket_start(bucket_number(timestamp, width), width)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in milliseconds."""
    return F.unix_millis(end) - F.unix_millis(start)


def ingest_lag() -> Column:
    """Return the ingestion lag in milliseconds, which can be negative if the source clock is ahead."""
    return millis_between("ts_event", "ts_ingest")
