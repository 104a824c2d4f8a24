"""Clock helpers: tick offsets and the month-day-year clock text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltrace.schemas import CLOCK_FORMAT


def base_time(base: str) -> Column:
    """A literal timestamp such as '2024-01-01 00:00:00' (session zone)."""
    return F.lit(base).cast("timestamp")


def add_minutes(base: str | Column, minutes: Column) -> Column:
    """base + minutes, exact to the microsecond."""
    b = base_time(base) if isinstance(base, str) else base
    return F.timestamp_add("MINUTE", minutes, b)


def format_clock(ts: Column) -> Column:
    """Timestamp as 'MM-dd-yyyy HH:mm:ss'; fractions of a second are cut off."""
    return F.date_format(ts, CLOCK_FORMAT)
