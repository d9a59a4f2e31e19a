"""Extract UTC calendar fields from an epoch-millisecond column.

All fields use integer arithmetic, so they are independent of the session and system time zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
SATURDAY = 5


def period_index(period_ms: int, millis_col: str = "timestamp_ms") -> Column:
    """Return the number of whole periods since the epoch, using floor division even before 1970."""
    return F.expr(f"({millis_col} - pmod({millis_col}, {period_ms})) div {period_ms}")


def utc_date(millis_col: str = "timestamp_ms") -> Column:
    return F.date_from_unix_date(period_index(DAY_MS, millis_col).cast("int"))


def utc_hour(millis_col: str = "timestamp_ms") -> Column:
    return F.expr(f"int(pmod({millis_col}, {DAY_MS}) div {HOUR_MS})")


def utc_weekday(millis_col: str = "timestamp_ms") -> Column:
    """Return the UTC day of the week, where Monday is 0 and Sunday is 6."""
    return F.weekday(utc_date(millis_col))


def hour_start(millis_col: str = "timestamp_ms") -> Column:
    return F.timestamp_millis(period_index(HOUR_MS, millis_col) * HOUR_MS)
