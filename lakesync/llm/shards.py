"""Even shards from sampled splitters.

Rows are ordered by a key.  A sample of keys, drawn in proportion to row sizes,
gives the boundaries of ranges of about equal size.  A range that is still too
large, because many rows share one key, is subdivided by row id.  Running
totals of sizes then tell where each row stands in the whole order, and equal
shares of that line are the shards.  Everything is DataFrame code.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.llm.tables import documents, written

SHARDS = 24
RANGES_PER_SHARD = 8
DRAWS_PER_RANGE = 16
#: A range this many times the mean size is subdivided by row id instead of key.
OVERFULL = 2
#: Besides the text, a row takes the bytes of its id.
ROW_BYTES = 8


def splitters(rows: DataFrame, ranges: int) -> list[int]:
    """Keys at the quantiles of total size, from a sample of at most about ``DRAWS_PER_RANGE`` keys a range.

    A row is drawn with a chance of its size over the step; one at least a step
    long is always drawn and weighs its own size.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    step = max(total / (ranges * DRAWS_PER_RANGE), 1.0)
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(chance * step < F.col("size")).select("key", F.greatest("size", F.lit(step)).alias("weight")).collect()
    keys, sums = [], []
    for key, weight in sorted(drawn):
        keys.append(key)
        sums.append((sums[-1] if sums else 0) + weight)
    return sorted({keys[bisect.bisect_left(sums, sums[-1] * i / ranges)] for i in range(1, ranges)}) if keys else []


def range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """How many boundaries are at or below the key, by a tree of comparisons."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    below, above = range_of(key, bounds[:middle], first), range_of(key, bounds[middle + 1 :], first + middle + 1)
    return F.when(key < bounds[middle], below).otherwise(above)


def before(total: str, *group: str, order: str | list[str]) -> Column:
    """The sum of ``total`` over the earlier rows of the group."""
    window = Window.partitionBy(*group).orderBy(*([order] if isinstance(order, str) else order))
    return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def shard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` (0 up) and ``slot`` (0 up without gaps in each shard) to rows with ``doc_id``, ``key`` and ``size``.

    The total sizes of two shards differ by about one row at most.  Rows with
    equal keys are neighbours, so they share a shard unless a boundary falls
    between them or they overfill a range.
    """
    ranges = shards * RANGES_PER_SHARD
    ranged = rows.withColumn("range", range_of(F.col("key"), splitters(rows, ranges)))
    stats = ranged.groupBy("range").agg(F.sum("size").alias("range_size"), F.count("*").alias("range_rows"))
    spark, found = rows.sparkSession, sorted(stats.collect())  # one row a range
    total, cells, at, number = sum(r.range_size for r in found), [], 0, 0
    for r in found:
        cells.append((r.range, at, number, int(r.range_rows**0.5) + 1, r.range_size * ranges > OVERFULL * total))
        at, number = at + r.range_size, number + r.range_rows
    cells = spark.createDataFrame(cells, "range int, range_at long, range_number long, slices int, overfull boolean")

    mixed = F.when(F.col("overfull"), F.xxhash64("doc_id", "key")).otherwise(F.xxhash64("key"))
    sliced = ranged.join(F.broadcast(cells), "range").withColumn("slice", F.pmod(mixed, F.col("slices")))
    slices = sliced.groupBy("range", "slice").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    slices = slices.select("range", "slice", before("size", "range", order="slice").alias("slice_at"), before("rows", "range", order="slice").alias("slice_number"))
    order = ["key", "doc_id", "size"]
    running = sliced.withColumn("at", before("size", "range", "slice", order=order)).withColumn(
        "number", F.row_number().over(Window.partitionBy("range", "slice").orderBy(*order)) - 1
    )
    middle = F.col("range_at") + F.col("slice_at") + F.col("at") + F.col("size") / 2
    placed = running.join(slices, ["range", "slice"]).select(
        *rows.columns,
        F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("range_number") + F.col("slice_number") + F.col("number")).alias("number"),
    )
    placed = written(placed, "placed")
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("number") - F.col("first")).drop("number", "first")


def document_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shards of near equal bytes: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    Equal texts are neighbours.  A null text has no bytes and the checksum 0.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(docs).select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    return shard(written(rows, "sizes"), shards).drop("key")
