"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and shift timestamps that
fall into a daylight-saving gap. These functions use only interval arithmetic, so they are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    lpad,
    minute,
    month,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

from wickwatch.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Evaluation interval for rules and panels, in seconds. Each multiple of it is a tick.
TICK = 30
TICKS_PER_MINUTE = MINUTE // TICK
TICKS_PER_DAY = DAY // TICK

# Using 0001-01-01 as the epoch keeps all offsets positive, so truncation rounds down.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH_PLUS_MICROSECOND_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'"
_UNIX_EPOCH_OFFSET_SECONDS = 62_135_596_800


def seconds(count: float) -> Column:
    """Return an interval literal of `count` seconds."""
    return expr(f"INTERVAL '{count:.6f}' SECOND")


def milliseconds(duration_ms: ColumnOrName) -> Column:
    """Convert a duration in milliseconds to an interval, rounded to whole microseconds."""
    return seconds(1e-6) * F.round(as_column(duration_ms) * 1000).cast("long")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`."""
    return interval_to_seconds(as_column(end) - as_column(start))


def period(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the last period boundary at or before `ts`."""
    return floor((as_column(ts) - expr(_EPOCH_SQL)).cast("long") / period_seconds)


def ceil_period(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the first period boundary at or after `ts`."""
    return (
        floor(
            (as_column(ts) - expr(_EPOCH_PLUS_MICROSECOND_SQL)).cast("long")
            / period_seconds
        )
        + 1
    )


def period_to_timestamp(period_index: ColumnOrName, period_seconds: int) -> Column:
    """Convert an index from `period` or `ceil_period` to a timestamp."""
    return expr(_EPOCH_SQL) + seconds(period_seconds) * as_column(period_index)


def truncate(ts: ColumnOrName, period_seconds: int) -> Column:
    """Truncate `ts` to the start of its period, such as the minute, hour or day."""
    return period_to_timestamp(period(ts, period_seconds), period_seconds)


def timestamp_to_tick(ts: ColumnOrName) -> Column:
    """Return the index of the first tick at or after `ts`."""
    return ceil_period(ts, TICK)


def tick_to_timestamp(tick: ColumnOrName) -> Column:
    """Convert a tick index to a timestamp."""
    return period_to_timestamp(tick, TICK)


def to_instant(ts: ColumnOrName) -> Column:
    """Convert `ts` to TIMESTAMP_LTZ, the only type watermarks accept, truncated to the second."""
    return timestamp_seconds(period(ts, 1) - _UNIX_EPOCH_OFFSET_SECONDS)


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to a UTC TIMESTAMP_NTZ, truncated to the second. Inverse of `to_instant`."""
    return period_to_timestamp(unix_seconds(instant) + _UNIX_EPOCH_OFFSET_SECONDS, 1)


def date_of(ts: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(ts).cast("date")


def format_day(ts: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd`."""
    return date_of(ts).cast("string")


def format_hour(ts: ColumnOrName, separator: str = " ") -> Column:
    """Format a timestamp as `yyyy-MM-dd HH`, with `separator` between the date and hour."""
    return concat(format_day(ts), lit(separator), lpad(hour(ts).cast("string"), 2, "0"))


def calendar_features(ts: ColumnOrName) -> list[Column]:
    """Extract the calendar features used as model inputs. Monday is day 0."""
    day = date_of(ts)
    return [
        minute(ts).alias("minute_of_hour"),
        hour(ts).alias("hour_of_day"),
        weekday(day).alias("day_of_week"),
        dayofmonth(day).alias("day_of_month"),
        month(day).alias("month_of_year"),
    ]
