"""Arithmetic on timezone-naive timestamps.

The bank's timestamps have no time zone. Spark's ``date_format``, ``date_trunc`` and
``timestamp_diff`` convert such values through the session time zone, which shifts any that fall in
a daylight-saving gap. The expressions here return the same result in every time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Used for end-date sentinels, which overflow in pandas."""
    return F.substring(timestamp.cast("string"), 1, 19)


def day_of(column: str) -> Column:
    return F.col(column).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def bucket_number(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the midnight-aligned time bucket that contains ``timestamp``."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_lit(datetime.min), interval_lit(width)
    )


def bucket_start(timestamp: Column, width: timedelta) -> Column:
    """Truncate ``timestamp`` to a multiple of ``width``, such as the start of the hour."""
    return timestamp_ntz_lit(datetime.min) + interval_lit(width) * bucket_number(
        timestamp, width
    )


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds for window range frames, which require integers."""
    return bucket_number(timestamp, _MICROSECOND)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used by ``to_micros``."""
    return duration // _MICROSECOND
