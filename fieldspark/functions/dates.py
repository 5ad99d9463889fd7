"""Calendar helpers for monthly exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column, offset: int = -1) -> Column:
    """First day of the month ``offset`` months from ``day``'s month."""
    return F.trunc(F.add_months(F.trunc(day, "month"), offset), "month")


def month_end(day: Column, offset: int = -1) -> Column:
    """Last day of that month."""
    return F.last_day(month_start(day, offset))


def month_label(day: Column, offset: int = -1) -> Column:
    """``yyyy-MM`` label of that month, zero-padded."""
    return F.date_format(month_start(day, offset), "yyyy-MM")


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int")
    )


def ts_literal(value: str) -> Column:
    """A UTC timestamp literal from ISO text (``Z`` suffix or a bare date).

    The text is read as a wall-clock time in UTC whatever the session zone,
    so ``2025-01-01`` means midnight UTC.
    """
    text = value.replace("T", " ").replace("Z", "")
    if len(text) == 10:
        text += " 00:00:00"
    return F.to_utc_timestamp(F.lit(text).cast("timestamp_ntz"), "UTC").cast("timestamp")
