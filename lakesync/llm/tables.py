"""Shared steps of the operators: intermediate tables, samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.session import run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` saved as Parquet in the shared folder and read back.

    Cuts the lineage: what follows reads files that every executor can reach,
    so a lost executor never repeats the work above.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm-{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(df: DataFrame, *more: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (string), so other columns never clash."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *more)


def whole(df: DataFrame) -> Column:
    """All columns of a row but its text in one, ``doc``, to keep beside a verdict on the text."""
    return F.struct(*(df[c] for c in df.columns if c != "text")).alias("doc")


def with_whole(schema: str, df: DataFrame) -> StructType:
    """``schema`` followed by the text and the column that ``whole`` makes."""
    return StructType.fromDDL(f"{schema}, text string").add("doc", df.select(whole(df)).schema["doc"].dataType)


def restored(found: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that ``whole`` was made from, with their ``columns`` in order."""
    return found.select(*(F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in columns))


def remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: a split that never changes.  A null id gives 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, per_class: int) -> tuple[DataFrame, np.ndarray]:
    """Texts of at most ``per_class`` rows labelled 0 and as many labelled 1, with ``y``; and how many labels a row of each class stands for.

    The choice depends on a hash of the id alone.  The sample is joined as a
    broadcast, which is safe: it never has more than ``2 * per_class`` rows.
    """
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(column).cast("int").alias("y"))
        .where("doc_id is not null and y in (0, 1)")
        .dropDuplicates(["doc_id"])
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    chosen = [known.where(F.col("y") == y).orderBy("draw", "doc_id").limit(per_class) for y in (0, 1)]
    sizes = dict(known.groupBy("y").count().collect())
    weights = np.array([max(sizes.get(y, 0) / per_class, 1.0) for y in (0, 1)])
    return documents(docs).join(F.broadcast(chosen[0].unionByName(chosen[1]).drop("draw")), "doc_id"), weights


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: numbers 0, 1, 2 ... without gaps within each value of ``group``, which must have few values.

    No task sees a whole group.  A group of n rows is cut into about sqrt(n)
    slices by a hash of ``order``; rows are numbered within a slice, and slices
    start where the ones before them end.  ``df`` is read twice.
    """
    slices = df.groupBy(group).agg(F.ceil(F.sqrt(F.count("*"))).alias("slices"))
    sliced = df.join(F.broadcast(slices), group).withColumn("slice", F.pmod(F.xxhash64(*order), F.col("slices"))).drop("slices")
    starts = sliced.groupBy(group, "slice").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(group, "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy(group, "slice").orderBy(*order))
    return sliced.withColumn(name, within - 1).join(starts, [group, "slice"]).withColumn(name, F.col(name) + F.col("begin")).drop("slice", "begin")
