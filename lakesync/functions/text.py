"""Text conversions shared by replication and reporting.

Replicas hold every column as text, printed the way a cast to string prints
it: booleans ``true``/``false``, timestamps ``yyyy-MM-dd HH:mm:ss`` with up to
six fractional digits and trailing zeros dropped, dates ``yyyy-MM-dd``,
doubles in Spark's shortest form, integers as digits, NULL kept as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def as_text(col: Column | str) -> Column:
    """Cast any column to its text form (NULL stays NULL)."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def as_number(col: Column | str) -> Column:
    """Read text as a double; text that is not a decimal number ('7d', 'NaN') gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.cast("string").rlike(DECIMAL_NUMBER), c.try_cast("double"))


def as_whole_number(col: Column | str) -> Column:
    """Read text as a 64-bit integer; '7.0', 'x' and overflow give NULL."""
    return (F.col(col) if isinstance(col, str) else col).try_cast("bigint")


def is_true_text(col: Column | str) -> Column:
    """True when the text is 'true' in any case; false otherwise, NULL included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def text_equal(left: Column, right: Column) -> Column:
    """Exact text equality where two NULLs are equal."""
    return left.eqNullSafe(right)


def pad_postal_code(col: Column | str, width: int = 5) -> Column:
    """Left-pad an all-digit code shorter than ``width`` with zeros.

    Postal codes that travelled as JSON numbers lose their leading zeros;
    '2134' becomes '02134'.  Other text is returned unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]+$") & (F.length(c) < width), F.lpad(c, width, "0")).otherwise(c)
