"""Date and time functions. Timestamps are truncated in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

from reelmart.functions.columns import ColumnOrName, fill_null

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
SECOND_MICROS = 1_000_000


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_day_end(date: ColumnOrName) -> Column:
    """Return the exclusive end of the date: midnight UTC on the following day."""
    return timestamp_seconds((unix_date(date).cast("long") + 1) * DAY_SECONDS)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time, rounded down to whole seconds."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def decade(date: ColumnOrName) -> Column:
    """Return the year rounded down to a multiple of ten."""
    return year(date) - pmod(year(date), lit(10))


def year_span(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the difference in calendar years (31 December to 1 January is 1), or 0 if either date is null."""
    return fill_null(year(end_date) - year(start_date), 0)
