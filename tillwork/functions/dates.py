"""Date and time expressions for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.functions.columns import ColumnOrName, as_column


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date, aliased as ``day``."""
    return as_column(timestamp).cast("date").alias("day")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, aliased as ``month``."""
    return F.trunc(as_column(timestamp).cast("date"), "month").alias("month")


def payment_week_of(day: ColumnOrName) -> Column:
    """Return the Monday of the date's Saturday-to-Friday week, aliased as ``week``."""
    return F.trunc(F.date_add(day, 2), "week").alias("week")


def start_of_day(day: date) -> Column:
    """Return the start of the day as a ``timestamp_ntz`` literal."""
    return F.lit(day).cast("timestamp_ntz")


def as_timestamp_ntz(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def end_of_day(day: date) -> datetime:
    """Return midnight at the start of the next day. A datetime is returned unchanged."""
    return (
        day
        if isinstance(day, datetime)
        else datetime.combine(day + timedelta(days=1), time())
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, or null if ``end`` is earlier."""
    start, end = as_column(start), as_column(end)
    return F.when(end >= start, (end - start).cast("bigint"))
