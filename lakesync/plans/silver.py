"""Recommendation history: the silver table built from the bronze request log.

Bronze holds one row per landed JSON record, with the file it came from and
the time of the run that loaded it.  Silver has one row per recommendation:
the ``orders`` JSON array is parsed into structs and exploded, and the
request's attributes are taken from the record and from its file path.
Everything here is narrow (no shuffle): parsing and exploding run where the
bronze rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.json import explode_items, parse_json_array, recommendation_schema
from lakesync.functions.paths import (
    CUSTOMER_SEGMENT,
    REQUEST_TYPE_SEGMENT,
    base_name,
    path_segment,
)
from lakesync.functions.times import parse_timestamp

# The eight text fields of a landed recommendation request, in file order.
REQUEST_FIELDS = (
    "orders_requested",
    "orders",
    "profile_id",
    "use_profile",
    "config",
    "features",
    "async_origin",
    "timestamp",
)
REQUEST_SCHEMA_DDL = ", ".join(f"{name} string" for name in REQUEST_FIELDS)

# Bronze adds file lineage and the load time to the eight request fields.
BRONZE_COLUMNS = REQUEST_FIELDS + ("input_file_name", "processed_time")

SILVER_COLUMNS = (
    "order_recommendation",
    "profile_id",
    "use_profile",
    "config",
    "features",
    "async_origin",
    "timestamp",
    "input_file_name",
    "request_id",
    "customer_id",
    "request_type",
    "processed_time",
)

DEFAULT_POSITIONS = {"customer_id": CUSTOMER_SEGMENT, "request_type": REQUEST_TYPE_SEGMENT}


def bronze_from_records(records: DataFrame, run_time: str, path_col: str = "file_path") -> DataFrame:
    """Bronze rows from landed records that carry their file's URI.

    Every record of the run gets the same ``processed_time``.
    """
    return records.select(
        *REQUEST_FIELDS,
        F.col(path_col).alias("input_file_name"),
        F.lit(run_time).cast("timestamp").alias("processed_time"),
    )


def request_attributes(bronze: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Bronze with the request time parsed and the path fields split out."""
    positions = positions or DEFAULT_POSITIONS
    path = F.col("input_file_name")
    return bronze.select(
        "orders",
        "profile_id",
        "use_profile",
        "config",
        "features",
        "async_origin",
        parse_timestamp("timestamp").alias("timestamp"),
        "input_file_name",
        base_name(path).alias("request_id"),
        path_segment(path, positions["customer_id"]).alias("customer_id"),
        path_segment(path, positions["request_type"]).alias("request_type"),
        "processed_time",
    )


def recommendation_history(
    bronze: DataFrame,
    fields=None,
    positions: dict[str, int] | None = None,
) -> DataFrame:
    """Silver: one row per recommendation in each bronze record's ``orders``.

    Requests whose ``orders`` is NULL, empty or malformed give no row; a NULL
    element gives a row with a NULL ``order_recommendation``.  ``fields``
    limits the parsed struct to the named recommendation fields (all 38 by
    default); kept fields have the same values either way.
    """
    parsed = request_attributes(bronze, positions).withColumn(
        "order_recommendations", parse_json_array("orders", recommendation_schema(fields))
    )
    return explode_items(parsed, "order_recommendations", "order_recommendation", list(SILVER_COLUMNS[1:]))


def flatten_recommendation(silver: DataFrame, fields) -> DataFrame:
    """Silver with the named struct fields lifted to top-level columns."""
    return silver.select(
        "*", *[F.col(f"order_recommendation.{f}").alias(f) for f in fields]
    )
