"""Batch reads of landed JSON files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakesync.session import tune_file_listing


JSON_FILES = "*.json"


def json_scan(spark: SparkSession, folders: list[str], schema: StructType | str) -> DataFrame:
    """Read the ``.json`` files right in ``folders`` with a fixed schema, adding each row's file URI."""
    tune_file_listing(spark)
    return spark.read.schema(schema).option("pathGlobFilter", JSON_FILES).json(folders).withColumn("input_file_name", F.col("_metadata.file_path"))


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when a path pattern matches at least one file or folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def day_globs(prefix: str, as_of: str, days: int = 2, backfill: bool = False) -> list[str]:
    """``yyyy/MM/dd`` folder globs for ``as_of`` and the days before it, or every day."""
    prefix = prefix.rstrip("/")
    if backfill:
        return [f"{prefix}/*/*/*"]
    day = dt.date.fromisoformat(as_of[:10])
    return [f"{prefix}/{(day - dt.timedelta(days=i)).strftime('%Y/%m/%d')}" for i in range(days)]


def dated_json_scan(
    spark: SparkSession,
    prefix: str,
    schema: StructType | str,
    as_of: str,
    backfill: bool = False,
    days: int = 2,
) -> DataFrame | None:
    """Read today's and yesterday's day folders of a feed, or all of them.

    Globs that match nothing are left out instead of failing the read; None
    when no folder exists.  Only the named folders are listed, so the cost
    follows the days read, not the feed's history.
    """
    globs = [g for g in day_globs(prefix, as_of, days, backfill) if glob_matches(spark, f"{g}/{JSON_FILES}")]
    if not globs:
        return None
    return json_scan(spark, globs, schema)
