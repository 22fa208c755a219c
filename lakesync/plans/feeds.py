"""Reports over the API request feeds: failed calls, store syncs, shipment info."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions.paths import day_folder
from lakesync.functions.times import parse_timestamp, utc_date
from lakesync.operators.asof import latest_before
from lakesync.operators.spans import joined_spans
from lakesync.session import cut_lineage

# Fields of a failed-request record, in feed order.
FAILED_REQUEST_FIELDS = (
    "endpoint",
    "requestTime",
    "statusCode",
    "errorMessage",
    "requestBody",
    "retryCount",
    "clientVersion",
)
# failed_requests/<endpoint>/<yyyy>/<MM>/<dd>/<name>.json: the day starts at segment 7.
FAILED_REQUEST_DAY_SEGMENT = 7
SUCCESS_STATUS = 200
P95_ACCURACY = 10000


def failed_request_summary(failed: DataFrame) -> DataFrame:
    """Daily failed calls per endpoint and status, with retry use."""
    return failed.groupBy(
        "endpoint", utc_date(parse_timestamp("requestTime")).alias("request_date"), "statusCode"
    ).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count("retryCount").alias("with_retry"),
        F.coalesce(F.sum("retryCount"), F.lit(0)).cast("bigint").alias("retries"),
        F.count_if(F.col("errorMessage").rlike("[\\r\\n]")).alias("long_messages"),
    )


def schema_drift_report(failed: DataFrame, fields=FAILED_REQUEST_FIELDS) -> DataFrame:
    """When each feed field first held a value, and in how many records.

    One pass computes two aggregates per field; the single result row is
    turned into one row per field.
    """
    day = day_folder("file_path", FAILED_REQUEST_DAY_SEGMENT)
    aggs = []
    for name in fields:
        present = F.col(f"`{name}`").isNotNull()
        aggs.append(F.min(F.when(present, day)).alias(f"first_{name}"))
        aggs.append(F.count_if(present).alias(f"rows_{name}"))
    wide = failed.agg(*aggs)
    per_field = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(f"first_{name}").alias("first_day"),
                F.col(f"rows_{name}").alias("rows_with_field"),
            )
            for name in fields
        ]
    )
    return wide.select(F.inline(per_field))


def _sync_details(name: str):
    return F.col(f"responseDetails.responseText.details.{name}")


def sync_health_daily(sync: DataFrame) -> DataFrame:
    """Daily store-sync calls, failures and order counts per environment."""
    status = F.col("responseDetails.statusCode")
    return sync.groupBy(
        F.lower(F.trim("env")).alias("env"), utc_date(parse_timestamp("requestTime")).alias("request_date")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(status.isNull() | (status != SUCCESS_STATUS)).alias("failures"),
        *[
            F.coalesce(F.sum(_sync_details(src)), F.lit(0)).cast("bigint").alias(dst)
            for src, dst in (("ordersFetched", "fetched"), ("ordersCreated", "created"), ("ordersSkipped", "skipped"))
        ],
    )


def sync_store_last_success(sync: DataFrame) -> DataFrame:
    """Per store, the last successful call and the failed calls after it.

    The per-store summary is one row per store; joining it back to the calls
    is the only second pass, and AQE splits a store with very many calls.
    """
    calls = sync.select(
        F.col("requestParams.storeId").alias("store_id"),
        parse_timestamp("requestTime").alias("t"),
        F.coalesce(F.col("responseDetails.statusCode") == SUCCESS_STATUS, F.lit(False)).alias("ok"),
    ).where(F.col("store_id").isNotNull() & F.col("t").isNotNull())
    summary = calls.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("calls"), F.max(F.when(F.col("ok"), F.col("t"))).alias("last_success")
    )
    after = (
        calls.join(summary.select("store_id", "last_success"), "store_id")
        .where(~F.col("ok") & (F.col("last_success").isNull() | (F.col("t") > F.col("last_success"))))
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("failures_since"))
    )
    return summary.join(after, "store_id", "left").select(
        "store_id", "calls", "last_success", F.coalesce("failures_since", F.lit(0)).cast("bigint").alias("failures_since")
    )


def sync_errors(sync: DataFrame) -> DataFrame:
    """One row per error message of each store-sync call, in list order."""
    return sync.select(
        F.col("file_path").alias("input_file_name"),
        F.col("requestParams.storeId").alias("store_id"),
        F.posexplode(_sync_details("errors")).alias("position", "error"),
    )


def shipment_info_latency(calls: DataFrame) -> DataFrame:
    """Approximate p95 response time and error rate per carrier and day."""
    status = F.col("response_status")
    return calls.groupBy(
        "carrier_code", utc_date(parse_timestamp("request_time")).alias("request_date")
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(status.isNull() | (status != SUCCESS_STATUS)).alias("errors"),
        F.percentile_approx("response_ms", 0.95, P95_ACCURACY).cast("double").alias("p95_ms"),
    )


def sync_coverage_gaps(sync: DataFrame) -> DataFrame:
    """Periods for which no successful call fetched a store's orders, and the failed calls that tried to.

    A call spans the time from its ``since`` to its request.  Calls without a
    store or a readable span are ignored.  Gaps lie between a store's first and
    last moment in any call, failed ones included.
    """
    store = F.struct(F.lower(F.trim("env")).alias("env"), F.col("requestParams.storeId").alias("store_id"))
    calls = cut_lineage(
        sync.select(
            store.alias("store"),
            "file_path",
            parse_timestamp("requestParams.since").alias("since"),
            parse_timestamp("requestTime").alias("until"),
            F.coalesce(F.col("responseDetails.statusCode") == SUCCESS_STATUS, F.lit(False)).alias("ok"),
        )
        .where("store.store_id is not null and since <= until")
        .distinct()
    )
    # The ends of the period count as covered moments, so every gap lies between two covered spans.
    ends = calls.groupBy("store").agg(F.array(F.min("since"), F.max("until")).alias("ends")).select("store", F.explode("ends").alias("since"))
    covered = joined_spans(calls.where("ok").select("store", "since", "until").unionByName(ends.withColumn("until", F.col("since"))), ["store"], "since", "until")
    in_order = Window.partitionBy("store").orderBy("since")
    gaps = cut_lineage(
        covered.select("store", F.lag("until").over(in_order).alias("gap_start"), F.col("since").alias("gap_end"), (F.row_number().over(in_order) - 1).alias("gap"))
        .where("gap_start is not null")
    )

    # The gaps that a failed call touches are neighbours: from the first that ends after its start to the last that starts before its end.
    begun = gaps.select("store", F.col("gap_start").alias("at"), F.struct("gap", "gap_end").alias("begun"))
    failed = calls.where("not ok and since < until").select("store", "file_path", "until", F.col("since").alias("at"))
    first = F.when(F.col("begun.gap_end") > F.col("at"), F.col("begun.gap")).otherwise(F.coalesce("begun.gap", F.lit(0)) + 1)
    entered = latest_before(failed, begun, "store", "at", "begun").select("store", "file_path", first.alias("first"), F.timestamp_micros(F.unix_micros("until") - 1).alias("at"))
    touched = latest_before(entered, begun, "store", "at", "begun").where(F.col("first") <= F.col("begun.gap"))
    tried = touched.select("store", "file_path", F.explode(F.sequence("first", "begun.gap")).alias("gap")).distinct().groupBy("store", "gap").agg(F.count(F.lit(1)).alias("failed_calls"))
    return gaps.join(tried, ["store", "gap"], "left").select("store.*", "gap_start", "gap_end", F.coalesce("failed_calls", F.lit(0)).alias("failed_calls"))
