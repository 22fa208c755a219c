"""Rows in order of time within a key: stretches that touch, and numbering.

Both work in two steps.  A key's rows are first cut into time slices, so one
key with most of the rows is the work of many tasks; then the few rows that
are left of each slice meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.operators.asof import SLICE_SECONDS


def joined_spans(spans: DataFrame, keys: Sequence[str], start: str, end: str, sums: Sequence[str] = (), reach_micros: int = 0, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per longest run of spans that overlap or lie at most ``reach_micros`` apart.

    Keeps ``keys``, the first ``start``, the last ``end`` and the totals of the
    ``sums`` columns.  NULL keys are keys of their own; starts and ends must
    not be NULL.
    """

    def join(rows: DataFrame, within: list[str]) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(start, end)
        reached = F.max(F.unix_micros(end)).over(order.rowsBetween(Window.unboundedPreceding, -1)) + reach_micros
        opens = rows.withColumn("_opens", F.when(F.unix_micros(start) <= reached, 0).otherwise(1))
        run = F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        totals = [F.sum(c).alias(c) for c in sums]
        return opens.withColumn("_run", run).groupBy(*within, "_run").agg(F.min(start).alias(start), F.max(end).alias(end), *totals).drop("_run")

    sliced = spans.select(*keys, start, end, *sums, F.floor(F.unix_seconds(start) / slice_seconds).alias("_slice"))
    return join(join(sliced, [*keys, "_slice"]).drop("_slice"), [*keys])


def numbered_by_time(rows: DataFrame, key: str, time: str, ties: Sequence[str], slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Adds ``seq``, from 1 within each ``key`` by ``time`` and then ``ties``, and ``previous``, the time of the row before.

    Keys and times must not be NULL.  ``rows`` is read twice, so pass rows that
    are saved or cheap to read.
    """
    sliced = rows.withColumn("_slice", F.floor(F.unix_seconds(time) / slice_seconds))
    order = Window.partitionBy(key, "_slice").orderBy(time, *ties)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        sliced.groupBy(key, "_slice")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(time).alias("_last"))
        .select(key, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_begin"), F.last("_last").over(earlier).alias("_end"))
    )
    numbered = sliced.withColumn("_number", F.row_number().over(order)).withColumn("_before", F.lag(time).over(order))
    return numbered.join(begins, [key, "_slice"]).select(
        *rows.columns, (F.col("_begin") + F.col("_number")).cast("int").alias("seq"), F.coalesce("_before", "_end").alias("previous")
    )
