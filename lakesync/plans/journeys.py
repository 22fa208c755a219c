"""Orders followed across requests, orders and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.json import explode_items, parse_json_array, recommendation_schema
from lakesync.functions.paths import base_name
from lakesync.functions.times import hours_between, offset_to_instant, parse_timestamp, utc_date
from lakesync.operators.asof import latest_before
from lakesync.operators.spans import numbered_by_time
from lakesync.plans.shipments import MILESTONES
from lakesync.session import cut_lineage

OFFER_FIELDS = ("order_id", "carrier_code", "carrier_service_code", "recommendation_rank")


def offers(records: DataFrame, fields=OFFER_FIELDS) -> DataFrame:
    """One row per recommendation in the request log that names an order.

    ``request_time`` is NULL where the request has no readable time.  Requests
    with malformed ``orders`` give no row.
    """
    parsed = records.select(
        base_name("file_path").alias("request_id"),
        parse_timestamp("timestamp").alias("request_time"),
        parse_json_array("orders", recommendation_schema(fields)).alias("items"),
    )
    items = explode_items(parsed, "items", "item", ["request_id", "request_time"])
    return items.select("request_id", "request_time", "item.*").where(F.col("order_id").isNotNull())


def order_funnel_daily(orders: DataFrame, records: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per day of new orders, how many were recommended, labelled, shipped and delivered.

    The three tables are put under each other and merged by order once, so an
    order counts once however many requests and shipments it has.
    """
    live = shipments.where(~F.col("is_deleted"))
    stages = ("recommended", "labelled", "shipped", "delivered")
    facts = [
        orders.where(~F.col("is_deleted")).select(F.col("id").cast("string").alias("order_id"), utc_date("added_datetime").alias("added_date")),
        offers(records, ("order_id",)).select("order_id", F.lit(True).alias("recommended")),
        live.select(
            F.col("order_id").cast("string").alias("order_id"),
            F.col("label_created_dttm").isNotNull().alias("labelled"),
            F.col("shipped_dttm").isNotNull().alias("shipped"),
            F.col("delivered_dttm").isNotNull().alias("delivered"),
        ),
    ]
    together = facts[0].unionByName(facts[1], allowMissingColumns=True).unionByName(facts[2], allowMissingColumns=True)
    per_order = together.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("added_date").alias("added_date"), *[F.max(s).alias(s) for s in stages]
    )
    return (
        per_order.where(F.col("added_date").isNotNull())
        .groupBy("added_date")
        .agg(F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col(s)).alias(s) for s in stages])
    )


def shipped_candidate_rank(shipments: DataFrame, records: DataFrame) -> DataFrame:
    """For each labelled shipment, the rank of the shipped service in the last recommendation before its label.

    The last recommendation is that of the latest time, then of the greatest
    request id.  ``chosen_rank`` is NULL if it didn't offer the service.
    """
    choice = ("carrier_code", "carrier_service_code")
    offered = cut_lineage(
        offers(records)
        .where(F.col("request_time").isNotNull())
        .groupBy("order_id", "request_time", "request_id", *choice)
        .agg(F.min(F.col("recommendation_rank").try_cast("int")).alias("chosen_rank"))
    )
    labelled = shipments.where(~F.col("is_deleted") & F.col("order_id").isNotNull() & F.col("label_created_dttm").isNotNull()).select(
        "id", F.col("order_id").cast("string").alias("order_id"), offset_to_instant("label_created_dttm").alias("at"), *choice
    )
    requests = offered.select("order_id", F.col("request_time").alias("at"), F.struct("request_time", "request_id").alias("request")).distinct()
    last = latest_before(labelled, requests, "order_id", "at", "request").select("id", "order_id", *choice, "request.*")
    ranked = last.join(offered, ["order_id", "request_time", "request_id", *choice], "left")
    return ranked.select("id", "request_id", "request_time", "chosen_rank")


FAILED_BODY = "struct<customer_id: bigint, orders: array<string>>"


def failed_recommendations_to_replay(failed: DataFrame, records: DataFrame) -> DataFrame:
    """Orders whose failed recommendation calls no later successful one made up for.

    An order counts as served only by a request after its last failure; one
    at the same time doesn't count.
    """
    failures = (
        failed.where(F.col("endpoint") == "recommendation")
        .select("file_path", parse_timestamp("requestTime").alias("at"), F.from_json("requestBody", FAILED_BODY).alias("body"))
        .where(F.col("at").isNotNull())
        .select("file_path", "at", "body.customer_id", F.explode("body.orders").alias("order_id"))
        .where(F.col("order_id").isNotNull())
    )
    # Once per order and file first, so that no order's files are gathered in one place.
    per_file = failures.groupBy("order_id", "file_path").agg(
        F.min("at").alias("first_failed"), F.max(F.struct("at", "customer_id")).alias("last")
    )
    per_order = per_file.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("failures"), F.min("first_failed").alias("first_failed"), F.max("last").alias("last")
    )
    served = offers(records, ("order_id",)).groupBy("order_id").agg(F.max("request_time").alias("served"))
    open_orders = per_order.join(served, "order_id", "left").where(F.col("served").isNull() | (F.col("served") <= F.col("last.at")))
    return open_orders.select("order_id", F.col("last.customer_id").alias("customer_id"), "failures", "first_failed", F.col("last.at").alias("last_failed"))


def order_event_timeline(orders: DataFrame, records: DataFrame, failed: DataFrame, shipments: DataFrame) -> DataFrame:
    """Everything that happened to each order, numbered by time, with the hours since the event before.

    ``ref`` names the order, request file or shipment that an event comes
    from.  Repeated events count once; those without an order or a readable
    time are left out.
    """
    added = orders.select(F.col("id").cast("string").alias("order_id"), F.lit("added").alias("event"), F.col("added_datetime").alias("event_time"), F.col("id").cast("string").alias("ref"))
    recommended = offers(records, ("order_id",)).select("order_id", F.lit("recommended"), "request_time", "request_id")
    calls = failed.where(F.col("endpoint") == "recommendation").select(
        F.explode(F.from_json("requestBody", FAILED_BODY)["orders"]), F.lit("recommendation_failed"), parse_timestamp("requestTime"), base_name("file_path")
    )
    milestones = [F.struct(F.lit(m.removesuffix("_dttm")).alias("event"), offset_to_instant(m).alias("event_time")) for m in MILESTONES]
    handled = (
        shipments.where(~F.col("is_deleted"))
        .select(F.col("order_id").cast("string").alias("order_id"), F.col("id").cast("string").alias("ref"), F.explode(F.array(*milestones)).alias("milestone"))
        .select("order_id", "milestone.*", "ref")
    )
    events = added.union(recommended).union(calls).union(handled).where("order_id is not null and event_time is not null").distinct()
    numbered = numbered_by_time(cut_lineage(events), "order_id", "event_time", ["event", "ref"])
    return numbered.select("order_id", "seq", "event", "event_time", "ref", hours_between(F.col("event_time"), F.col("previous")).alias("hours_since_previous"))
