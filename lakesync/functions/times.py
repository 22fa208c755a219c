"""Reading times from text.

All functions return NULL for text they cannot read instead of failing, so a
single bad record never stops a load.  Text without a zone is read in the
session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DATE_AND_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Request-time text to an instant.

    Accepts ISO date-times with ``T`` or a space, an optional fraction and an
    optional ``Z`` or offset.  Anything without a full date and a time gives
    NULL: epoch digits, a bare date, year or time, empty text and words.
    """
    return F.when(_c(col).rlike(DATE_AND_TIME), _c(col).try_cast("timestamp"))


def offset_to_local(col: Column | str) -> Column:
    """Date-time text with a UTC offset to the local wall-clock time it shows.

    The offset is dropped, not applied: ``2024-03-01 23:30:00.1234567 -05:00``
    gives ``2024-03-01 23:30:00.123456``.  Digits past the sixth fractional
    place are cut.  Text without a full date and a time gives NULL.
    """
    return F.when(_c(col).rlike(DATE_AND_TIME), _c(col).try_cast("timestamp_ntz"))


def offset_to_instant(col: Column | str) -> Column:
    """Date-time text with a UTC offset to the instant it denotes.

    ``2024-03-01 23:30:00 -05:00`` is ``2024-03-02 04:30:00`` UTC.  Text
    without a full date and a time gives NULL, as in ``parse_timestamp``.
    """
    return parse_timestamp(col)


def hours_between(later: Column, earlier: Column) -> Column:
    """Signed hours from ``earlier`` to ``later``, NULL when either is NULL."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros / F.lit(3_600_000_000.0)


def utc_date(col: Column | str) -> Column:
    """The date of an instant in the session time zone (UTC in the jobs)."""
    return F.to_date(_c(col))


def midnight_days_before(as_of: str, days_back: int) -> Column:
    """Midnight ``days_back`` days before the date of ``as_of``, as a timestamp."""
    return F.date_sub(F.to_date(F.lit(as_of)), days_back).cast("timestamp")
