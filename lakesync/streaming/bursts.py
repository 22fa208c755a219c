"""Bursts of failed calls, kept up to date by a stream.

What is stored is one row per burst, not per call.  Each micro-batch turns its
own calls into bursts and joins these with the stored ones that they touch, so
a call that arrives late can still lengthen a burst or join two of them.  A
watermark would have to drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.times import parse_timestamp
from lakesync.operators.spans import joined_spans
from lakesync.sinks.tables import publish_folder

#: The fields of a failed call that bursts depend on.
FEED = "endpoint string, requestTime string, statusCode bigint, requestBody string"
BURSTS = "endpoint string, customer_id bigint, started_at timestamp, ended_at timestamp, failures bigint, server_errors bigint"
KEYS = ["endpoint", "customer_id"]
#: Calls further apart than this belong to different bursts.
QUIET_MICROS = 30 * 60 * 1_000_000
SERVER_ERROR = 500


def single_failures(calls: DataFrame) -> DataFrame:
    """Each failed call with a readable time as a burst of its own."""
    customer = F.from_json("requestBody", "customer_id string")["customer_id"]
    at = parse_timestamp("requestTime")
    return calls.select(
        "endpoint",
        F.when(customer.rlike(r"^-?\d+$"), customer.try_cast("bigint")).alias("customer_id"),
        at.alias("started_at"),
        at.alias("ended_at"),
        F.lit(1).cast("bigint").alias("failures"),
        F.coalesce(F.col("statusCode") >= SERVER_ERROR, F.lit(False)).cast("bigint").alias("server_errors"),
    ).where("started_at is not null")


def merged(bursts: DataFrame) -> DataFrame:
    """Bursts of one endpoint and merchant joined where no more than the quiet time lies between them."""
    return joined_spans(bursts, KEYS, "started_at", "ended_at", ["failures", "server_errors"], QUIET_MICROS)


def track_bursts(feed: DataFrame, root: str) -> DataFrame:
    """Adds everything pending in ``feed`` to the bursts kept under ``root``, and returns them all.

    Each micro-batch publishes a whole new version, made from the one before
    it.  A batch that is retried after a crash finds its version there and
    changes nothing, so no call counts twice.
    """
    spark, root = feed.sparkSession, root.rstrip("/")

    def add_batch(calls: DataFrame, batch_id: int) -> None:
        new = single_failures(calls)
        if batch_id:
            new = new.unionByName(spark.read.schema(BURSTS).parquet(f"{root}/bursts/version={batch_id - 1}"))
        publish_folder(spark, merged(new), f"{root}/bursts/version={batch_id}")

    query = feed.writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{root}/_checkpoints").trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    versions = spark.read.schema(f"{BURSTS}, version bigint").parquet(f"{root}/bursts")
    # Every version holds the bursts of the one before, so only a version without any has no row here.
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")
