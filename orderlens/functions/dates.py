"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def utc_hour_start(ts: Column | str) -> Column:
    """A timestamp truncated to the hour in UTC, whatever the session zone."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_midnight_seconds(day: dt.date | str) -> int:
    """Seconds since the epoch at 00:00 UTC of ``day``."""
    return (as_date(day) - dt.date(1970, 1, 1)).days * 86400


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double, exact to the microsecond."""
    def micros(c):
        return F.unix_micros(F.col(c) if isinstance(c, str) else c)
    return (micros(later) - micros(earlier)).cast("double") / F.lit(3_600_000_000.0)
