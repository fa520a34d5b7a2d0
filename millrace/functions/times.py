"""Microsecond-precision arithmetic on `timestamp_ntz` columns that store UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import as_column

HOUR = timedelta(hours=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Casting from a string avoids conversion from the local time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def timedelta_to_micros(span: timedelta) -> int:
    """Convert `span` to whole microseconds."""
    return span // timedelta(microseconds=1)


def interval_text(span: timedelta) -> str:
    """Format `span` as an interval string for window and watermark arguments."""
    return f"{timedelta_to_micros(span)} microseconds"


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.unix_micros(as_column(timestamp).cast("timestamp"))


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the epoch to a `timestamp_ntz`."""
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional seconds."""
    return (to_micros(end) - to_micros(start)) / 1e6


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional milliseconds."""
    return (to_micros(end) - to_micros(start)) / 1e3


def truncate_time(unit: str, timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its minute, hour or day."""
    return F.date_trunc(unit, timestamp).cast("timestamp_ntz")


def in_time_range(
    timestamp: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Return true if `start <= timestamp < end`. A bound of None leaves that side unbounded."""
    timestamp = as_column(timestamp)
    in_range = F.lit(True)
    if start is not None:
        in_range &= timestamp >= timestamp_literal(start)
    if end is not None:
        in_range &= timestamp < timestamp_literal(end)
    return in_range


def explode_hours(start: Column | str, end: Column | str) -> Column:
    """Generate one row per hour from `start` to `end`, inclusive."""
    return F.explode(F.sequence(start, end, F.lit(HOUR)))


def is_weekend(timestamp: Column | str) -> Column:
    """Return true if `timestamp` falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5
