"""Month helpers and date/time literals, independent of the session and system time zones."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first of the month, which is cheaper to group by than a string."""
    return F.trunc(day, "month")


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(day) * 12 + F.month(day) - 1


def format_year_month(day: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(day, "yyyy-MM")


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a date-typed null if `day` is None."""
    return F.lit(day.isoformat() if day else None).cast("date")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a timestamp literal without a time zone. Dates map to midnight at the start of the day."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        raise ValueError(f"load stamps carry no time zone, got {value}")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for use as a load timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def periods_between(start_month: str, end_month: str) -> list[str]:
    """Return all months from `start_month` to `end_month` inclusive, as YYYY-MM."""
    start, end = (
        datetime.strptime(month, "%Y-%m") for month in (start_month, end_month)
    )
    if start > end:
        raise ValueError(
            f"the first month {start_month} is after the last month {end_month}"
        )
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]
