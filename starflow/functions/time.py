"""Epoch arithmetic and date part extraction.

All timestamps are stored in UTC as ``timestamp_ntz``. Spark's built-in epoch functions return
timezone-aware timestamps, whose hour and day would depend on the session time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Spark stores timestamps as 64-bit microseconds, which overflow just above this many seconds.
MAX_EPOCH_SECONDS = 9_000_000_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def int_divide(value: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero. Spark's ``/`` would cast to double."""
    return F.call_function("div", _to_column(value), F.lit(divisor))


def floor_divide(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity to get the index of the period containing ``value``."""
    value = _to_column(value)
    return int_divide(value, divisor) - (value % divisor < 0).cast("int")


def _null_if_out_of_range(value: Column | str, limit: int) -> Column:
    return F.when(_to_column(value).between(-limit, limit), _to_column(value))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.timestamp_add(
        "SECOND", _null_if_out_of_range(seconds, MAX_EPOCH_SECONDS), F.expr(_EPOCH)
    )


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero to whole seconds."""
    return from_epoch_seconds(int_divide(millis, SECOND_MS))


def from_epoch_millis_exact(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp with millisecond precision."""
    return F.timestamp_add(
        "MILLISECOND",
        _null_if_out_of_range(millis, MAX_EPOCH_SECONDS * SECOND_MS),
        F.expr(_EPOCH),
    )


def to_zoned_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to the timezone-aware timestamp that watermarks require. Never stored."""
    return F.timestamp_millis(
        _null_if_out_of_range(millis, MAX_EPOCH_SECONDS * SECOND_MS)
    )


def to_epoch_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds. Inverse of ``from_epoch_millis_exact``."""
    return (
        (_to_column(timestamp) - F.expr(_EPOCH)).cast("decimal(20,3)") * SECOND_MS
    ).cast("bigint")


def midnight_millis(day: datetime.date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - datetime.date(1970, 1, 1)).days * DAY_MS


def utc_day(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_divide(millis, DAY_MS).try_cast("int"))


def week_start(day: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the Monday of its week."""
    return F.trunc(_to_column(day).cast("date"), "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(_to_column(day).cast("date"), "month")


def extract_weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the hour, day of month, ISO week, month, calendar year and weekday, keyed by column name."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": extract_weekday(timestamp),
    }
