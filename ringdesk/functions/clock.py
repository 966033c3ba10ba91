"""Local timestamp arithmetic.

All timestamps are `timestamp_ntz`. Spark's `date_trunc`, `timestampdiff` and `unix_timestamp` pass
such values through the session time zone and shift them around daylight-saving changes, so the
helpers here work on whole seconds since 1970-01-01 00:00 local time instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, as_column

MINUTE = 60
QUARTER = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The timestamp format used in the logs, and a matching regex that rejects year 0.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59, in seconds since 1970.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def time_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp."""
    return as_column(timestamp) + F.lit(seconds).cast("interval second")


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 00:00 local time."""
    return seconds_between(time_literal(date(1970, 1, 1)), timestamp)


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert local epoch seconds to a timestamp; the inverse of `to_seconds`."""
    return add_seconds(time_literal(date(1970, 1, 1)), as_column(seconds))


def min_timestamp() -> Column:
    """Return a sentinel earlier than any valid log timestamp."""
    return from_seconds(F.lit(MIN_EPOCH_SECONDS - 1))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    return F.floor(to_seconds(timestamp) / bucket_seconds)


def time_bucket_start(bucket: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp for a bucket index from `time_bucket`."""
    return from_seconds(as_column(bucket) * bucket_seconds)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(time_bucket(timestamp, HOUR), HOUR)


def to_local_date(timestamp: ColumnOrName) -> Column:
    """Return the local date of a timestamp."""
    return as_column(timestamp).cast("date")


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching `unix_date`."""
    return (day - date(1970, 1, 1)).days


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the local date."""
    return F.date_sub(to_local_date(timestamp), F.weekday(to_local_date(timestamp)))


def parse_time(text: ColumnOrName) -> Column:
    """Parse `text` strictly as `TIME_FORMAT`, returning null for malformed or invalid values."""
    text = as_column(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


@dataclass(frozen=True)
class EpochRule:
    """Settings for converting the telephone system's UTC epochs to local time.

    The system writes seconds and milliseconds into the same column; values above
    `millisecond_threshold` are milliseconds.
    """

    utc_offset_hours: float = -5
    millisecond_threshold: float = 1e10

    @property
    def offset_seconds(self) -> int:
        return round(self.utc_offset_hours * HOUR)

    def in_milliseconds(self, epoch: ColumnOrName) -> Column:
        return as_column(epoch) > self.millisecond_threshold

    def local_seconds(self, epoch: ColumnOrName) -> Column:
        """Convert a UTC epoch to whole local epoch seconds; null outside the years 1 to 9999."""
        epoch = as_column(epoch)
        utc_seconds = F.when(self.in_milliseconds(epoch), epoch / 1000).otherwise(epoch)
        offset = self.offset_seconds
        is_in_range = (utc_seconds > MIN_EPOCH_SECONDS - offset - 1) & (
            utc_seconds < MAX_EPOCH_SECONDS - offset + 1
        )
        return F.when(is_in_range, utc_seconds.try_cast("bigint") + offset)


DEFAULT_EPOCH_RULE = EpochRule()
