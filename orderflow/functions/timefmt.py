"""Timestamps: literals, cutoffs and ISO-8601 text.

Stored times are UTC wall times (``timestamp_ntz``). Cutoffs are literals so
that Catalyst folds them and pushes ``col >= literal`` into the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of exported and replayed order times: microseconds and a Z suffix.
ISO_MICROS_Z = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# Send times: microseconds and an explicit UTC offset.
ISO_MICROS_OFFSET = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def as_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value.replace("Z", "+00:00")).replace(tzinfo=None)


def ntz_lit(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal for a UTC wall time."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def hours_before(as_of: datetime | date | str, hours: float) -> Column:
    """``as_of`` minus ``hours``, as a literal."""
    return ntz_lit(as_datetime(as_of) - timedelta(hours=hours))


def midnight_days_before(as_of: datetime | date | str, days: int) -> Column:
    """Midnight of the date ``days`` before ``as_of``'s date, as a literal."""
    start = as_datetime(as_of).date() - timedelta(days=days)
    return ntz_lit(start)


def iso_text(col: Column | str, pattern: str = ISO_MICROS_Z) -> Column:
    """Format a UTC wall time as ISO-8601 text."""
    return F.date_format(col, pattern)


def utc_from_text(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC wall time; NULL when it does not parse.

    Text with ``Z`` or an offset is converted to UTC; text without an offset
    is read as UTC (the session time zone every job pins). Text must start
    with a year of four digits: a time alone would be read as today's.
    """
    return F.when(text.rlike(r"^\s*\d{4}(-|\s*$)"), text.try_cast("timestamp")).cast("timestamp_ntz")
