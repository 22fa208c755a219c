"""Every version of a row with the time in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.operators.changes import numeric_key
from lakesync.operators.columns import stringify

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def first_versions(replica: DataFrame, valid_from: str) -> DataFrame:
    """One open version per replica row."""
    return replica.withColumns({VALID_FROM: F.lit(valid_from).cast("timestamp"), VALID_TO: F.lit(None).cast("timestamp")})


def next_versions(history: DataFrame, source: DataFrame, run_time: str, key: str = "id") -> DataFrame:
    """The history after a run at ``run_time`` that found ``source``.

    Rows that differ from their open version, as text, close it and open one
    of their own; new rows open one; the version of a row that is gone is
    closed.  Keys match on their integer value; source rows without such a
    key are left out.  The same source again changes nothing, and a version
    opened at this very run time is replaced instead of closed.

    Both sides meet in one join, so all closed and opened versions are part of
    one result, to be written in one piece.
    """
    now = F.lit(run_time).cast("timestamp")
    data = [c for c in source.columns if c != key]
    current = history.where(F.col(VALID_TO).isNull())
    current = current.select(numeric_key(current, key).alias("_key"), F.struct(*history.columns).alias("_old"))
    found = stringify(source)
    found = found.select(numeric_key(found, key).alias("_key"), F.struct(*source.columns).alias("_new")).where(F.col("_key").isNotNull())

    same = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    for c in data:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    columns = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    opened = F.struct(*[F.col(f"_new.{c}").alias(c) for c in columns], now.alias(VALID_FROM), F.lit(None).cast("timestamp").alias(VALID_TO))
    closed = F.struct(*[F.col(f"_old.{c}").alias(c) for c in columns], F.col(f"_old.{VALID_FROM}").alias(VALID_FROM), now.alias(VALID_TO))
    versions = F.when(same, F.array("_old")).otherwise(
        F.array(F.when(F.col(f"_old.{VALID_FROM}") < now, closed), F.when(F.col("_new").isNotNull(), opened))
    )
    joined = current.join(found, "_key", "full_outer").select(F.explode(versions).alias("v")).where(F.col("v").isNotNull()).select("v.*")
    return history.where(F.col(VALID_TO).isNotNull()).unionByName(joined)
