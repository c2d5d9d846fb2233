"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from eventfold.functions.columns import ColumnOrName, to_column

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

MICROSECOND = timedelta(microseconds=1)

_MINUTE_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    seconds = to_column(seconds)
    return when(
        seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), timestamp_seconds(seconds)
    )


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    millis = to_column(millis)
    in_range = millis.between(MIN_EPOCH_SECOND * 1000, MAX_EPOCH_SECOND * 1000 + 999)
    return when(in_range, timestamp_millis(millis))


def parse_minute(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm` as a UTC timestamp, returning null for any other input."""
    text = to_column(text)
    return when(
        text.rlike(_MINUTE_TIMESTAMP_PATTERN),
        concat(text, lit(":00Z")).try_cast("timestamp"),
    )


def format_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm` in UTC."""
    minute = pmod(period_index(timestamp, timedelta(minutes=1)), lit(60))
    time_parts = [
        lpad(part.cast("string"), 2, "0") for part in (utc_hour(timestamp), minute)
    ]
    return concat(
        utc_date(timestamp).cast("string"),
        lit(" "),
        time_parts[0],
        lit(":"),
        time_parts[1],
    )


def period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    micros = unix_micros(timestamp)
    period_micros = lit(period // MICROSECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return timestamp_micros(period_index(timestamp, period) * (period // MICROSECOND))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return pmod(period_index(timestamp, timedelta(hours=1)), lit(24)).cast("int")


def shifted(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return timestamp_micros(unix_micros(timestamp) + duration // MICROSECOND)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole minutes from `start` to `end`."""
    return call_function("div", unix_seconds(end) - unix_seconds(start), lit(60))


def format_watermark_delay(delay: timedelta) -> str:
    """Format a duration as an interval string for `withWatermark`."""
    return f"{delay // timedelta(milliseconds=1)} milliseconds"
