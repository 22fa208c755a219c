"""As-of joins: for each row, what was last known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the time slices that a key's rows are cut into.
SLICE_SECONDS = 86_400


def latest_before(left: DataFrame, right: DataFrame, key: str, time: str, value: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``left`` with the ``value`` of the latest ``right`` row of the same key at or before its time.

    Of several right rows at that time the greatest value counts; without an
    earlier row, or with a NULL key or time, the value is NULL.  Both sides
    are read twice, so pass rows that are saved or cheap to read.

    No row meets more than one other: both sides are sorted together by time.
    A key's rows are cut into time slices, so one key with most of the rows is
    the work of many tasks; what a slice starts with comes from the last row
    of the slices before it.
    """
    cut = F.floor(F.unix_seconds(time) / slice_seconds)
    known = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(value).alias("_value"), cut.alias("_slice")
    )
    asked = left.select(F.col(key).alias("_key"), F.col(time).alias("_time"), cut.alias("_slice"), F.struct(*left.columns).alias("_row"))

    # Rows of right come before rows of left at the same time, the greatest value last.
    together = known.unionByName(asked, allowMissingColumns=True)
    order = [F.col("_time"), F.col("_row").isNotNull(), F.col("_value")]
    so_far = Window.partitionBy("_key", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = together.withColumn("_own", F.last("_value", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())

    # A slice with many rows ends as one row here, so a key has no more rows than it has slices.
    ends = together.where(F.col("_key").isNotNull() & F.col("_slice").isNotNull()).groupBy("_key", "_slice").agg(
        F.max(F.when(F.col("_row").isNull(), F.struct("_time", "_value"))).alias("_last")
    )
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = ends.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier)["_value"].alias("_end"))
    found = own.join(begins, ["_key", "_slice"], "left")
    return found.select("_row.*", F.coalesce("_own", "_end").alias(value))
