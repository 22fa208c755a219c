"""Reading the lake's Parquet tables.

Source times are stored as UTC wall-clock values without a zone; they are
read as instants so that they compare with times parsed from request text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from lakesync.session import pin_utc


def as_instants(df: DataFrame) -> DataFrame:
    """Turn every top-level ``timestamp_ntz`` column into a UTC ``timestamp``."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    pin_utc(spark)
    return as_instants(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))
