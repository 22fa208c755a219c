"""Shipment reports and the dimension tables joined to shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.functions.times import hours_between, offset_to_instant, offset_to_local
from lakesync.operators.joins import broadcast_if_small

# The seven milestone texts, written with the source's UTC offset.
MILESTONES = (
    "label_created_dttm",
    "label_printed_dttm",
    "shipped_dttm",
    "out_for_delivery_dttm",
    "delivered_dttm",
    "exception_dttm",
    "canceled_dttm",
)


def milestones_local(shipments: DataFrame) -> DataFrame:
    """Each shipment's milestones as local wall-clock times, offset dropped."""
    return shipments.select("id", *[offset_to_local(c).alias(c) for c in MILESTONES])


def shipment_milestone_durations(shipments: DataFrame) -> DataFrame:
    """Hours from label to shipping, shipping to delivery and label to exception."""
    t = {c: offset_to_instant(c) for c in ("label_created_dttm", "shipped_dttm", "delivered_dttm", "exception_dttm")}
    return shipments.select(
        "id",
        hours_between(t["shipped_dttm"], t["label_created_dttm"]).alias("hours_to_ship"),
        hours_between(t["delivered_dttm"], t["shipped_dttm"]).alias("hours_to_deliver"),
        hours_between(t["exception_dttm"], t["label_created_dttm"]).alias("hours_to_exception"),
    )


def on_time_ship_rate(shipments: DataFrame) -> DataFrame:
    """Weekly share of shipments shipped on or before the estimated ship date."""
    shipped = shipments.where((F.col("is_deleted") == F.lit(False)) & F.col("shipped_dttm").isNotNull())
    rows = shipped.select(
        "warehouse_id",
        F.date_trunc("week", F.col("estimated_ship_date")).cast("date").alias("week_start"),
        (F.to_date(offset_to_local("shipped_dttm")) <= F.col("estimated_ship_date")).alias("on_time"),
    )
    stats = rows.groupBy("warehouse_id", "week_start").agg(
        F.count(F.lit(1)).alias("shipped"), F.count_if("on_time").alias("on_time")
    )
    return stats.withColumn("rate", F.col("on_time") / F.col("shipped"))


def shipment_status_counts(shipments: DataFrame) -> DataFrame:
    """Live shipments, weight and tracked shipments per customer and status."""
    return (
        shipments.where(~F.coalesce("is_deleted", F.lit(False)))
        .groupBy("customer_id", "status")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("weight").alias("total_weight"),
            F.count("tracking_number").alias("tracked"),
        )
    )


# Dimension tables of the platform are small and fixed; above this many rows
# the joins fall back to a shuffle.
DIMENSION_ROW_LIMIT = 100_000


def shipments_enriched(shipments: DataFrame, merchants: DataFrame, integrations: DataFrame) -> DataFrame:
    """Each shipment with its merchant's and integration's names."""
    m = merchants.select(
        F.col("id").alias("m_id"),
        F.regexp_replace("name", r"^\s+|\s+$", "").alias("merchant_name"),
        F.col("is_active").alias("merchant_active"),
    )
    i = integrations.select(F.col("id").alias("i_id"), F.col("name").alias("integration_name"))
    joined = shipments.join(
        broadcast_if_small(m, DIMENSION_ROW_LIMIT), F.col("customer_id") == F.col("m_id"), "left"
    ).join(broadcast_if_small(i, DIMENSION_ROW_LIMIT), F.col("integration_id") == F.col("i_id"), "left")
    return joined.select(
        "id", "customer_id", "order_id", "carrier_code", "status", "merchant_name", "merchant_active", "integration_name"
    )


def integration_required_fields(integrations: DataFrame) -> DataFrame:
    """One row per integration and distinct required field, with its first place."""
    pieces = integrations.select(
        F.col("id").alias("integration_id"),
        F.posexplode(F.split(F.col("required_fields"), ",")).alias("pos", "piece"),
    ).select("integration_id", (F.col("pos") + 1).alias("pos"), F.trim("piece").alias("field"))
    return (
        pieces.where(F.col("field") != F.lit(""))
        .groupBy("integration_id", "field")
        .agg(F.min("pos").cast("int").alias("position"))
    )
