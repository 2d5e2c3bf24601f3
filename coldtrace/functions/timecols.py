"""Elapsed-time and calendar expressions.

Elapsed times are whole units truncated toward zero (60.9 s is 60 s, and
-90 s is -1 minute), which is what ``timestamp_diff`` computes.  Calendar
days are taken in UTC from epoch microseconds, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
