"""Time arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``date_format``, ``timestamp_diff`` and ``timestamp_seconds`` all use the session
time zone and shift hours around DST transitions, so they are avoided throughout.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    substring_index,
    timestamp_add,
    to_date,
    trunc,
    weekday,
    when,
)

from envspark.functions.expressions import name_at_index

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Beyond this many seconds from the epoch, a 64-bit microsecond timestamp overflows.
_MAX_EPOCH_SECONDS = 9 * 10**12


def timestamp(time: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Create an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null if out of range."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return when(in_range, timestamp_add("SECOND", seconds, timestamp(EPOCH)))


def interval_since_epoch(time: Column) -> Column:
    """Return the interval since 1970-01-01, without time zone conversion."""
    return time - timestamp(EPOCH)


def to_whole_units(unit: timedelta, duration: Column) -> Column:
    """Convert an interval to a whole number of units, truncating the remainder."""
    return call_function("div", duration, interval(unit))


def to_fractional_units(unit: timedelta, duration: Column) -> Column:
    """Convert an interval to a fractional number of units."""
    return to_whole_units(MICROSECOND, duration) / (unit // MICROSECOND)


def day_of(time: Column | str) -> Column:
    """Return the calendar date."""
    return to_date(time)


def week_of(time: Column | str) -> Column:
    """Return the start date of the week (Monday)."""
    return trunc(day_of(time), "week")


def format_year_month(time: Column | str) -> Column:
    """Format the year and month as a string, such as ``2026-05``."""
    return substring_index(day_of(time).cast("string"), "-", 2)


def weekday_name(time: Column | str) -> Column:
    """Return the English weekday name, right-padded with spaces to the longest name's length."""
    width = max(map(len, WEEKDAYS))
    return name_at_index(
        [name.ljust(width) for name in WEEKDAYS], weekday(day_of(time))
    )
