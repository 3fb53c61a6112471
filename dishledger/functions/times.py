"""Date and time arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Spark's `date_trunc` and `unix_timestamp` depend on the session time zone. These functions do not,
so results are consistent across time zones and daylight saving transitions.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    make_dt_interval,
    substring,
    to_date,
    trunc,
)

# Sentinel end timestamp for an open-ended validity period.
OPEN_END_TS = datetime(2099, 12, 31)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all other stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_moment(value: datetime | date | str) -> datetime:
    """Convert a job parameter to a naive datetime. A date becomes midnight on that day."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, date):
        raise ValueError(f"Not a time: {value!r}")
    if not isinstance(value, datetime):
        return datetime.combine(value, time())
    if value.tzinfo is not None:
        raise ValueError(f"Times carry no zone here: {value!r}")
    return value


def timestamp_lit(value: datetime | date | str | None) -> Column:
    """Return a `timestamp_ntz` literal, or a typed null for None."""
    return lit(None if value is None else as_moment(value).isoformat()).cast(
        "timestamp_ntz"
    )


def is_after(column: str, cursor: datetime | None) -> Column:
    """Check that a timestamp is strictly after the cursor, or non-null if there is no cursor."""
    return (
        col(column).isNotNull()
        if cursor is None
        else col(column) > timestamp_lit(cursor)
    )


def day_of(column: Column | str) -> Column:
    """Return the calendar date; midnight counts as the start of the day."""
    return to_date(column)


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def week_start(column: str) -> Column:
    """Return the first day of the week (Monday)."""
    return trunc(day_of(column), "week")


def month_start(column: str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(column), "month")


def month_text(column: Column | str) -> Column:
    """Format a date or timestamp column as YYYY-MM."""
    return substring(day_of(column).cast("string"), 1, 7)


def format_month(day: date) -> str:
    """Format a Python date or datetime as YYYY-MM, matching `month_text`."""
    return day.isoformat()[:7]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")
