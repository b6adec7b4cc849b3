"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EPOCH_TO_FIRST_MONDAY = 4 * DAY


def as_utc(dt: datetime | None) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are treated as UTC, and None means the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + epoch_micros * MICROSECOND


def to_micros(dt: datetime) -> int:
    return duration_micros(as_utc(dt) - _EPOCH)


def duration_micros(span: timedelta) -> int:
    return span // MICROSECOND


def interval(span: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{span // timedelta(milliseconds=1)} milliseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal without the calendar rebasing `lit` applies before 1582."""
    return timestamp_micros(lit(to_micros(dt)))


def shift_timestamp(timestamp: Column | str, span: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + duration_micros(span))


def floor_slot(timestamp: Column | str, step: timedelta) -> Column:
    """Return the index of the epoch-aligned slot of length `step` that contains `timestamp`."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div",
        epoch_micros - pmod(epoch_micros, duration_micros(step)),
        lit(duration_micros(step)),
    )


def ceil_slot(timestamp: Column | str, step: timedelta) -> Column:
    """Return the index of the first slot that starts at or after `timestamp`."""
    return floor_slot(shift_timestamp(timestamp, step - MICROSECOND), step)


def slot_start(slot: Column, step: timedelta) -> Column:
    return timestamp_micros(slot.cast("bigint") * duration_micros(step))


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Truncate `timestamp` to its period. Weeks align to Monday, other periods to the epoch."""
    origin = duration_micros(_EPOCH_TO_FIRST_MONDAY) if step == WEEK else 0
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros - origin, duration_micros(step))
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor_slot(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / duration_micros(SECOND)
