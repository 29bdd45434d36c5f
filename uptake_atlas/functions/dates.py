"""UTC date and month expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as a sequential month index."""
    date = utc_date(timestamp)
    return F.year(date) * 12 + F.month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`utc_month` index as ``yyyy-MM``, e.g. ``2024-03``."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def add_days(timestamp: Column | str, days: int) -> Column:
    """Add ``days`` 24-hour periods to a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + days * _SECONDS_PER_DAY * 1_000_000
    )
