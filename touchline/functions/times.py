"""Date and time arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Built-ins such as timestampdiff and date_trunc interpret these values in the session time zone,
which shifts them around DST transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofweek,
    explode,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from touchline.clock import REPORT_ZONE, ReportWindow

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

_SECONDS_BEFORE_1970 = (datetime(1970, 1, 1) - datetime.min) // SECOND


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC literal that matches the source column type and allows predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def is_in_window(timestamp: Column | str, window: ReportWindow) -> Column:
    """Check whether a timestamp is within the report window, inclusive of both bounds."""
    return _to_column(timestamp).between(
        timestamp_literal(window.start), timestamp_literal(window.end)
    )


def to_local_time(utc_ts: Column | str) -> Column:
    """Convert a UTC timestamp to the report time zone, accounting for DST."""
    offset = _local_seconds(utc_ts) - _unix_seconds(utc_ts)
    return _to_column(utc_ts) + offset.cast("interval second")


def local_date(utc_ts: Column | str) -> Column:
    """Return the date of a UTC timestamp in the report time zone."""
    return date_from_unix_date(
        floor(_local_seconds(utc_ts) / (DAY // SECOND)).cast("int")
    )


def _local_seconds(utc_ts: Column | str) -> Column:
    # Avoid convert_timezone: it parses both zone names for every row and is several times slower.
    timestamp = timestamp_seconds(_unix_seconds(utc_ts))
    return unix_seconds(from_utc_timestamp(timestamp, REPORT_ZONE))


def _unix_seconds(utc_ts: Column | str) -> Column:
    # Count from year 1 so that truncating fractional seconds also rounds pre-1970 timestamps down.
    return (
        seconds_between(timestamp_literal(datetime.min), utc_ts) - _SECONDS_BEFORE_1970
    )


def to_utc_time(local_ts: Column | str) -> Column:
    """Convert a timestamp from the report time zone to UTC."""
    return convert_timezone(lit(REPORT_ZONE), lit("UTC"), local_ts)


def ceil_to_local_date(utc_ts: Column | str) -> Column:
    """Return the first local date that starts at or after the timestamp."""
    return date_add(local_date(_to_column(utc_ts) - lit(timedelta(microseconds=1))), 1)


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return date_sub(day, dayofweek(day) - 1)


def explode_date_range(first_date: date, last_date: date) -> Column:
    """Generate one row per date from `first_date` to `last_date`, inclusive."""
    if last_date < first_date:
        raise ValueError(f"the date range {first_date} to {last_date} is empty")
    return explode(sequence(lit(first_date), lit(last_date)))


def explode_covering_report_dates(day: Column | str) -> Column:
    """Generate one row per report date whose seven-day lookback window includes `day`."""
    return explode(sequence(date_add(day, 1), date_add(day, WEEK.days)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to a later `end`."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of whole periods from `start` to a later `end`."""
    return call_function("div", seconds_between(start, end), lit(period // SECOND))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket that contains the timestamp.

    Timestamps at most `width` apart fall in the same or adjacent buckets, so a time range join
    can be rewritten as an equi-join.
    """
    return periods_between(timestamp_literal(datetime.min), timestamp, width)
