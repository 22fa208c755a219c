"""Reports over landed recommendation request records.

Input rows are landed JSON records: the eight request fields plus
``file_path`` (the file's URI) and ``file_modified`` (its arrival time).
A request's id is its file's base name; a file re-delivered into a later day
folder keeps the base name, and a record can repeat inside one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.json import explode_items, json_holds_object, json_kind, json_shape
from lakesync.functions.paths import (
    CUSTOMER_SEGMENT,
    REQUEST_DAY_SEGMENT,
    REQUEST_TYPE_SEGMENT,
    base_name,
    day_folder,
    path_segment,
    segment_count,
)
from lakesync.functions.times import hours_between, parse_timestamp, utc_date

# A request-logging path has 13 segments, with this literal at position 7.
REQUEST_PATH_SEGMENTS = 13
REQUEST_KIND_SEGMENT = 7
REQUEST_KIND = "RECOMMENDATION_REQUEST"


def first_deliveries(records: DataFrame, fields: tuple[str, ...] = ("orders", "timestamp")) -> DataFrame:
    """One row per request id: the earliest delivery, with delivery counts.

    Of the record only ``fields`` are read and moved.

    Earliest by file_modified, then by the smaller file_path.  Records are
    first combined per file, then per request id; both steps keep a single
    small struct per group, so a hot customer never forms a large group.
    """
    per_file = records.groupBy(base_name("file_path").alias("request_id"), "file_path").agg(
        F.min(F.struct("file_modified", "file_path", *fields)).alias("first"),
        F.count(F.lit(1)).alias("records"),
    )
    per_request = per_file.groupBy("request_id").agg(
        F.min("first").alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("records").alias("records"),
    )
    path = F.col("first.file_path")
    return per_request.select(
        "request_id",
        path_segment(path, CUSTOMER_SEGMENT).alias("customer_id"),
        path_segment(path, REQUEST_TYPE_SEGMENT).alias("request_type"),
        path.alias("input_file_name"),
        F.col("first.file_modified").alias("file_modified"),
        *(F.col(f"first.{name}").alias(name) for name in fields),
        "deliveries",
        "records",
    )


def dedupe_request_deliveries(records: DataFrame) -> DataFrame:
    """Collapse re-delivered and repeated records to one row per request id."""
    return first_deliveries(records)


def hourly_request_load(records: DataFrame) -> DataFrame:
    """Requests per UTC hour and the busiest customer's share of them."""
    requests = first_deliveries(records, ("timestamp",)).select(
        F.date_trunc("hour", parse_timestamp("timestamp")).alias("hour"), "customer_id"
    ).where(F.col("hour").isNotNull())
    per_customer = requests.groupBy("hour", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_customer.groupBy("hour").agg(
        F.sum("n").alias("requests"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("customer_id").alias("customer_id"))).alias("top"),
    )
    return per_hour.select(
        "hour",
        "requests",
        F.col("top.customer_id").alias("top_customer"),
        (-F.col("top.neg_n") / F.col("requests")).alias("top_share"),
    )


def late_request_report(records: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per customer and arrival day, files that landed late against their request time."""
    per_file = records.groupBy("file_path").agg(
        F.min("file_modified").alias("file_modified"),
        F.max(hours_between(F.col("file_modified"), parse_timestamp("timestamp"))).alias("delay"),
    )
    return (
        per_file.select(
            path_segment("file_path", CUSTOMER_SEGMENT).alias("customer_id"),
            utc_date("file_modified").alias("arrival_date"),
            "delay",
        )
        .groupBy("customer_id", "arrival_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("delay") > late_hours).alias("late_files"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def request_file_audit(records: DataFrame) -> DataFrame:
    """Files, records, repeated lines and re-delivered files per customer and day folder.

    One shuffle groups the rows' hashes by file, so repeats are counted per file
    without moving their texts; re-delivery compares each file's day folder with the earliest folder of
    its request id over the file-level rows only.  The earliest folder comes
    from an aggregate joined back rather than a window, so a request
    delivered very many times is split by AQE's skew handling instead of
    landing in one window partition.
    """
    whole = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in records.columns])), 256)
    per_file = records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(whole).alias("distinct_records"),
    )
    files = per_file.select(
        "*",
        path_segment("file_path", CUSTOMER_SEGMENT).alias("customer_id"),
        day_folder("file_path", REQUEST_DAY_SEGMENT).alias("folder_date"),
        base_name("file_path").alias("request_id"),
    )
    first_folder = files.groupBy("request_id").agg(F.min("folder_date").alias("first_folder"))
    flagged = files.join(first_folder, "request_id").withColumn(
        "redelivered", F.col("folder_date") > F.col("first_folder")
    )
    return flagged.groupBy("customer_id", "folder_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("records").alias("records"),
        (F.sum("records") - F.sum("distinct_records")).alias("repeated_records"),
        F.count_if("redelivered").alias("redelivered_files"),
    )


def merchant_request_activity(merchants: DataFrame, records: DataFrame) -> DataFrame:
    """Per merchant, distinct requests and the latest request time (0 and NULL when none)."""
    activity = records.groupBy(path_segment("file_path", CUSTOMER_SEGMENT).alias("customer_id")).agg(
        F.count_distinct(base_name("file_path")).alias("requests"),
        F.max(parse_timestamp("timestamp")).alias("last_request"),
    )
    joined = merchants.join(activity, merchants["id"].cast("string") == activity["customer_id"], "left")
    return joined.select(
        merchants["id"],
        F.regexp_replace(merchants["name"], r"^\s+|\s+$", "").alias("name"),
        merchants["is_active"],
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.col("last_request"),
    )


QUARANTINE_REASONS = ("orders_missing", "orders_malformed", "orders_empty", "bad_timestamp", "bad_path")


def request_checks(records: DataFrame) -> DataFrame:
    """Each record with the array of checks it fails (empty when it passes).

    The orders text is parsed once into its shape, and the JSON checks read
    the shape; only lists mixing element types are looked into again.
    """
    orders = F.col("orders")
    shape = F.col("_orders_shape")
    kind = json_kind(shape)
    path = F.col("file_path")
    failures = F.array(
        F.when(orders.isNull(), F.lit("orders_missing")),
        F.when(kind.isin("invalid", "scalar"), F.lit("orders_malformed")),
        F.when(kind.isin("array", "object") & ~json_holds_object(orders, shape), F.lit("orders_empty")),
        F.when(parse_timestamp("timestamp").isNull(), F.lit("bad_timestamp")),
        F.when(
            (segment_count(path) != REQUEST_PATH_SEGMENTS)
            | ~F.coalesce(path_segment(path, REQUEST_KIND_SEGMENT) == F.lit(REQUEST_KIND), F.lit(False)),
            F.lit("bad_path"),
        ),
    )
    return (
        records
        .withColumn("_orders_shape", json_shape(orders))
        .withColumn("failed_checks", F.filter(failures, lambda r: r.isNotNull()))
        .drop("_orders_shape")
    )


def quarantine_bad_requests(records: DataFrame) -> DataFrame:
    """One row per record and failed check, with the record's file."""
    checked = request_checks(records).select(F.col("file_path").alias("input_file_name"), "failed_checks")
    return explode_items(checked, "failed_checks", "reason", ["input_file_name"]).select("input_file_name", "reason")
