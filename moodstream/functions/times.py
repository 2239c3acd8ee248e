"""Event-time parsing and UTC bucketing, using epoch arithmetic to stay independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Duration = str | timedelta

# Accepted ISO 8601 formats. Spark's own cast is far more lenient, yet supports only the extended ISO formats.
_MINUTE = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_TZ_AWARE_PATTERN = rf"\A{_MINUTE}{_SECONDS}{_ZONE}\z"
_TZ_NAIVE_PATTERN = rf"\A(?:\d{{4}}(?:-\d\d){{0,2}}|{_MINUTE}(?:{_SECONDS})?)\z"
_START_OF_YEAR = "YYYY-01-01T00:00:00"

# Less common formats: no separators, a decimal comma, or only hour or minute precision.
_ISO_TIMESTAMP_PATTERN = rf"\A(\d{{4}})(-?)(\d\d)\2(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_ZONE})?\z"
_ISO_EXTENDED_REPLACEMENT = "$1-$3-$4T$5:$6:$7.$8\\0$9"
_EMPTY_FIELD_PATTERN = r"(?<=:)(?=[:.])"
_MISSING_TZ_PATTERN = r"\.\d+\z"

_UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}


def seconds(duration: Duration) -> int:
    """Convert a timedelta or a string such as `10 seconds`, `5 min` or `1h` to whole seconds."""
    if isinstance(duration, timedelta):
        return int(duration.total_seconds())
    if match := re.fullmatch(r"(\d+) *([a-z]+)", duration.strip()):
        for unit, unit_seconds in _UNIT_SECONDS.items():
            if f"{unit}s".startswith(match[2]):
                return int(match[1]) * unit_seconds
    raise ValueError(f"{duration!r} is not a duration such as '10 seconds' or '1h'")


def to_micros(duration: Duration) -> int:
    """Convert a duration to microseconds."""
    return seconds(duration) * 1_000_000


def to_interval_string(duration: Duration) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{seconds(duration)} seconds"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def trailing_period(now: datetime, period: Duration) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of the period ending at `now`."""
    end = as_utc(now)
    return end - timedelta(seconds=seconds(period)), end


def in_trailing_period(timestamp: Column, now: datetime, period: Duration) -> Column:
    """Check whether a timestamp falls in `[now - period, now)`."""
    start, end = trailing_period(now, period)
    return (timestamp >= F.lit(start)) & (timestamp < F.lit(end))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, date or year, defaulting to UTC. Any other input yields null."""
    default_suffix = F.substr(F.lit(_START_OF_YEAR), F.length(text) + 1)
    extended = F.regexp_replace(
        F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, _ISO_EXTENDED_REPLACEMENT),
        _EMPTY_FIELD_PATTERN,
        "00",
    )
    normalized = (
        F.when(text.rlike(_TZ_AWARE_PATTERN), text)
        .when(text.rlike(_TZ_NAIVE_PATTERN), F.concat(text, default_suffix, F.lit("Z")))
        .when(
            text.rlike(_ISO_TIMESTAMP_PATTERN),
            F.regexp_replace(extended, _MISSING_TZ_PATTERN, "$0Z"),
        )
    )
    return normalized.try_cast("timestamp")


def fill_event_time(event_time: Column, fallback: Column) -> Column:
    """Return the event time, or `fallback` if null, truncated to the millisecond precision used in messages."""
    return F.timestamp_millis(F.unix_millis(F.coalesce(event_time, fallback)))


def slot(timestamp: Column | str, window_duration: Duration) -> Column:
    """Return the index of the tumbling window containing a timestamp, counted from the epoch."""
    window_seconds = seconds(window_duration)
    if window_seconds <= 0:
        raise ValueError("a window must last at least a second")
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def slot_start(window_index: Column, window_duration: Duration) -> Column:
    """Return the start timestamp for a window index produced by `slot`."""
    return F.timestamp_seconds(window_index * seconds(window_duration))


def floor_time(timestamp: Column | str, window_duration: Duration) -> Column:
    """Round a timestamp down to the start of its tumbling window."""
    return slot_start(slot(timestamp, window_duration), window_duration)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, aliased as `hour_start`."""
    return floor_time(timestamp, "1 hour").alias("hour_start")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(timestamp, "1 day").cast("int"))
