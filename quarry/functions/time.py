"""UTC calendar arithmetic on ``timestamp`` columns that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def floor_time(ts: Column | str, step_micros: int) -> Column:
    """Start of the aligned step (hour, 15 minutes, ...) holding an instant; steps align to 00:00 UTC."""
    return F.timestamp_micros(F.floor(micros(ts) / step_micros) * step_micros)


def utc_hour(ts: Column | str) -> Column:
    return floor_time(ts, MICROS_PER_HOUR)


def monday_of(day: Column | str) -> Column:
    """Monday on or before a date (weeks start Monday)."""
    d = F.unix_date(_col(day))
    return F.date_from_unix_date(d - F.pmod(d + 3, F.lit(7)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in seconds, as double, exact to the microsecond."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def bucket(ts: Column | str, width_micros: int) -> Column:
    """Index of the fixed-width time bucket holding an instant."""
    return F.floor(micros(ts) / width_micros)
