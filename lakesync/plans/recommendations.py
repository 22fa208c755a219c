"""Reports over the recommendation history (silver).

Every function takes silver as ``recommendation_history`` returns it (a
subset of the struct's fields is enough when it holds the fields used) and
returns an aggregate.  Numeric fields are their text read as numbers, so a
value that is not a number counts as NULL.  Aggregations combine on the map
side before the shuffle, so a merchant or warehouse holding a large share of
the rows does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesync.functions.text import as_number, is_true_text, pad_postal_code
from lakesync.functions.times import offset_to_local, utc_date
from lakesync.session import cut_lineage

REC = "order_recommendation"

# Struct fields each report reads; passing them to recommendation_history
# keeps the JSON parse to what the report needs.
FIELDS = {
    "approx_distinct_orders_per_customer": ["order_id"],
    "box_fill_ratio": ["box_sku", "product_volume", "box_volume_usable"],
    "candidates_per_order": None,
    "carrier_mix_rank1": ["recommendation_rank", "carrier_code"],
    "daily_request_counts": ["order_id"],
    "dry_ice_by_warehouse": [
        "recommendation_rank", "warehouse_code", "estimated_ship_date", "order_id",
        "dry_ice_volume", "order_perishability_id",
    ],
    "lane_transit_stats": [
        "carrier_service_code", "origin_postal_code", "destination_postal_code",
        "carrier_time_in_transit",
    ],
    "latest_recommendation_per_order": [
        "recommendation_rank", "order_id", "carrier_code", "carrier_service_code", "box_sku",
        "estimated_ship_date", "estimated_delivery_date", "carrier_time_in_transit",
    ],
    "order_weight_quantiles": ["recommendation_rank", "order_weight"],
    "recommendation_flips": ["recommendation_rank", "order_id", "carrier_service_code"],
    "top_box_skus": ["warehouse_code", "box_sku"],
    "weather_impact_daily": ["weather_impact", "weather_impact_total"],
    "weekend_delivery_share": ["recommendation_rank", "saturday_delivery", "sunday_delivery"],
}

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# estimate well inside 10% and small counts within one.
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most 1/10000 of the count.
PERCENTILE_ACCURACY = 10000


def field(name: str):
    return F.col(f"{REC}.{name}")


def rank_one(silver: DataFrame) -> DataFrame:
    """Rows whose recommendation_rank is exactly the text '1'."""
    return silver.where(field("recommendation_rank") == F.lit("1"))


def approx_distinct_orders_per_customer(silver: DataFrame) -> DataFrame:
    """Estimated number of distinct order ids per customer (HyperLogLog++)."""
    return (
        silver.where(field("order_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.approx_count_distinct(field("order_id"), DISTINCT_RSD).cast("double").alias("distinct_orders"))
    )


def box_fill_ratio(silver: DataFrame) -> DataFrame:
    """Product volume over usable box volume, per box SKU."""
    usable = as_number(field("box_volume_usable"))
    fill = F.when(usable > 0, as_number(field("product_volume")) / usable)
    return (
        silver.where(field("box_sku").isNotNull())
        .select(field("box_sku").alias("box_sku"), fill.alias("fill"))
        .groupBy("box_sku")
        .agg(
            F.count(F.lit(1)).alias("recommendations"),
            F.count("fill").alias("measured"),
            F.avg("fill").alias("avg_fill"),
            F.count_if(F.col("fill") > 1).alias("overfull"),
        )
    )


def candidates_per_order(silver: DataFrame) -> DataFrame:
    """How many distinct candidate rows each (request, order) pair offered.

    Identical silver rows (repeated records) count once.  The first
    aggregation is keyed by request and order, so no merchant-sized group
    forms; the second only counts pairs.
    """
    others = [c for c in silver.columns if c not in ("customer_id", "request_id")]
    pairs = (
        silver.where(F.col(REC).isNotNull() & field("order_id").isNotNull())
        .groupBy("customer_id", "request_id", field("order_id").alias("order_id"))
        .agg(F.count_distinct(F.struct(*others)).alias("candidates"))
    )
    return pairs.groupBy("customer_id", "candidates").agg(F.count(F.lit(1)).alias("pairs"))


def carrier_mix_rank1(silver: DataFrame) -> DataFrame:
    """Each carrier's share of a customer's top-ranked recommendations."""
    counts = (
        rank_one(silver)
        .groupBy("customer_id", field("carrier_code").alias("carrier_code"))
        .agg(F.count(F.lit(1)).alias("rank1_count"))
    )
    per_customer = Window.partitionBy("customer_id")
    return counts.withColumn("share", F.col("rank1_count") / F.sum("rank1_count").over(per_customer))


def daily_request_counts(silver: DataFrame) -> DataFrame:
    """Requests and recommendation rows per customer, request type and UTC day."""
    return (
        silver.groupBy("customer_id", "request_type", utc_date("timestamp").alias("request_date"))
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.count(F.lit(1)).alias("recommendations"),
        )
    )


def dry_ice_by_warehouse(silver: DataFrame) -> DataFrame:
    """Daily dry ice volume and orders of top-ranked recommendations per warehouse.

    Rows are first combined per order, so the distinct order counts need no
    second distinct aggregation.
    """
    ship_date = F.try_to_date(field("estimated_ship_date"), "yyyy-MM-dd")
    per_order = (
        rank_one(silver)
        .where(field("warehouse_code").isNotNull())
        .select(
            field("warehouse_code").alias("warehouse_code"),
            ship_date.alias("ship_date"),
            field("order_id").alias("order_id"),
            as_number(field("dry_ice_volume")).alias("dry_ice"),
            field("order_perishability_id").isNotNull().alias("perishable"),
        )
        .where(F.col("ship_date").isNotNull())
        .groupBy("warehouse_code", "ship_date", "order_id")
        .agg(F.sum("dry_ice").alias("dry_ice"), F.bool_or("perishable").alias("perishable"))
    )
    return per_order.groupBy("warehouse_code", "ship_date").agg(
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum("dry_ice"), F.lit(0.0)).alias("dry_ice_volume"),
        F.count_if(F.col("perishable") & F.col("order_id").isNotNull()).alias("perishable_orders"),
    )


def lane_transit_stats(silver: DataFrame) -> DataFrame:
    """Promised transit days per carrier service and three-digit postal lane."""
    lanes = silver.select(
        field("carrier_service_code").alias("carrier_service_code"),
        F.substring(pad_postal_code(field("origin_postal_code")), 1, 3).alias("origin3"),
        F.substring(pad_postal_code(field("destination_postal_code")), 1, 3).alias("dest3"),
        as_number(field("carrier_time_in_transit")).alias("transit"),
    ).dropna(subset=["carrier_service_code", "origin3", "dest3", "transit"])
    return lanes.groupBy("carrier_service_code", "origin3", "dest3").agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.avg("transit").alias("avg_transit_days"),
        F.max("transit").alias("max_transit_days"),
    )


LATEST_COLUMNS = (
    "carrier_code",
    "carrier_service_code",
    "box_sku",
    "estimated_ship_date",
    "estimated_delivery_date",
)


def latest_top_recommendations(silver: DataFrame, extra_fields=()) -> DataFrame:
    """Per order, the rank-one row of its most recent request.

    Latest by timestamp, then greatest request_id, then greatest file; the
    choice is one ``max`` over a struct led by those keys, which combines on
    the map side like any other aggregate.
    """
    payload = list(LATEST_COLUMNS) + [f for f in extra_fields if f not in LATEST_COLUMNS]
    ranked = rank_one(silver).where(field("order_id").isNotNull() & F.col("timestamp").isNotNull())
    best = F.max(
        F.struct(
            F.col("timestamp").alias("timestamp"),
            F.col("request_id").alias("request_id"),
            F.col("input_file_name").alias("input_file_name"),
            F.col("customer_id").alias("customer_id"),
            *[field(f).alias(f) for f in payload],
        )
    ).alias("best")
    chosen = ranked.groupBy(field("order_id").alias("order_id")).agg(best)
    return chosen.select(
        "order_id",
        F.col("best.customer_id").alias("customer_id"),
        F.col("best.request_id").alias("request_id"),
        F.col("best.timestamp").alias("timestamp"),
        *[F.col(f"best.{f}").alias(f) for f in payload],
    )


def latest_recommendation_per_order(silver: DataFrame) -> DataFrame:
    """For each order, the top-ranked recommendation from its most recent request."""
    return latest_top_recommendations(silver)


def order_weight_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of rank-one order weight per customer."""
    weights = rank_one(silver).select("customer_id", as_number(field("order_weight")).alias("w")).where(
        F.col("w").isNotNull()
    )
    return weights.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("w", 0.5, PERCENTILE_ACCURACY).alias("p50"),
        F.percentile_approx("w", 0.9, PERCENTILE_ACCURACY).alias("p90"),
    )


def recommendation_flips(silver: DataFrame) -> DataFrame:
    """Orders whose top-ranked carrier service differs between requests."""
    flips = (
        rank_one(silver)
        .where(field("order_id").isNotNull())
        .groupBy(field("order_id").alias("order_id"))
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.count_distinct(field("carrier_service_code")).alias("services"),
        )
    )
    return flips.withColumn("changed", F.col("services") > 1)


TOP_SKUS = 5


def top_box_skus(silver: DataFrame, k: int = TOP_SKUS) -> DataFrame:
    """The ``k`` box SKUs recommended most often at each warehouse.

    Counting comes first, so the ranking window sees one row per warehouse
    and SKU, never the recommendation rows themselves.
    """
    counts = (
        silver.where(field("warehouse_code").isNotNull() & field("box_sku").isNotNull())
        .groupBy(field("warehouse_code").alias("warehouse_code"), field("box_sku").alias("box_sku"))
        .agg(F.count(F.lit(1)).alias("recommendations"))
    )
    order = Window.partitionBy("warehouse_code").orderBy(F.col("recommendations").desc(), F.col("box_sku").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("warehouse_code", "rank", "box_sku", "recommendations")
    )


def weather_impact_daily(silver: DataFrame) -> DataFrame:
    """Daily count and share of weather-affected recommendations."""
    impacted = is_true_text(field("weather_impact"))
    rows = silver.where(F.col("timestamp").isNotNull() & F.col(REC).isNotNull()).select(
        utc_date("timestamp").alias("request_date"),
        impacted.alias("impacted"),
        F.when(impacted, as_number(field("weather_impact_total"))).alias("impact_total"),
    )
    return rows.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.count_if("impacted").alias("impacted"),
        (F.count_if("impacted") / F.count(F.lit(1))).alias("share"),
        F.avg("impact_total").alias("avg_impact_total"),
    )


def weekend_delivery_share(silver: DataFrame) -> DataFrame:
    """Daily share of rank-one recommendations relying on weekend delivery."""
    sat = is_true_text(field("saturday_delivery"))
    sun = is_true_text(field("sunday_delivery"))
    rows = rank_one(silver).where(F.col("timestamp").isNotNull()).select(
        utc_date("timestamp").alias("request_date"), sat.alias("sat"), sun.alias("sun")
    )
    return rows.groupBy("request_date").agg(
        F.count(F.lit(1)).alias("rank1"),
        F.count_if("sat").alias("saturday"),
        F.count_if("sun").alias("sunday"),
        (F.count_if(F.col("sat") | F.col("sun")) / F.count(F.lit(1))).alias("share"),
    )


def _paired_shipments(latest: DataFrame, shipments: DataFrame) -> DataFrame:
    """Live shipments joined to the latest top recommendation of their order."""
    live = shipments.where((F.col("is_deleted") == F.lit(False)) & F.col("order_id").isNotNull())
    rec = latest.select(
        F.col("order_id").alias("rec_order_id"),
        *[F.col(c).alias(f"rec_{c}") for c in latest.columns if c != "order_id"],
    )
    return live.join(rec, live["order_id"].cast("string") == rec["rec_order_id"], "inner")


def recommendation_adherence(latest: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per customer, how often shipments used the recommended carrier and service."""
    paired = _paired_shipments(latest, shipments)
    stats = paired.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("carrier_code") == F.col("rec_carrier_code")).alias("carrier_matches"),
        F.count_if(F.col("carrier_service_code") == F.col("rec_carrier_service_code")).alias("service_matches"),
    )
    return stats.withColumn("match_rate", F.col("carrier_matches") / F.col("shipments"))


def transit_promise_gap(latest: DataFrame, shipments: DataFrame) -> DataFrame:
    """Promised transit days of the latest top recommendation against actual days.

    ``latest`` must carry carrier_time_in_transit.  Actual days are the
    difference of the local dates written in the delivered and shipped texts.
    """
    paired = _paired_shipments(latest, shipments).select(
        "carrier_service_code",
        as_number(F.col("rec_carrier_time_in_transit")).alias("promised"),
        F.date_diff(
            F.to_date(offset_to_local("delivered_dttm")), F.to_date(offset_to_local("shipped_dttm"))
        ).alias("actual"),
    )
    counted = paired.where(F.col("promised").isNotNull() & F.col("actual").isNotNull())
    return counted.groupBy("carrier_service_code").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("promised").alias("avg_promised"),
        F.avg("actual").cast("double").alias("avg_actual"),
        F.count_if(F.col("actual") > F.col("promised")).alias("late"),
    )


PRODUCTS = "array<struct<sku: string, qty: string>>"


def product_demand_daily(silver: DataFrame) -> DataFrame:
    """Orders and units of each product per warehouse and ship date, from each order's latest top recommendation.

    Latest by timestamp, then request id, then file.  Rows that are equal in
    all columns count once; others of that file all count.  A quantity that is
    no whole number counts as 0.
    """
    latest = F.struct("timestamp", "request_id", "input_file_name").alias("latest")
    products = F.when(F.ltrim(field("products")).startswith("["), F.from_json(field("products"), PRODUCTS))
    top = cut_lineage(
        rank_one(silver)
        .where(field("order_id").isNotNull() & F.col("timestamp").isNotNull())
        .select(
            field("order_id").alias("order_id"),
            latest,
            field("warehouse_code").alias("warehouse_code"),
            F.try_to_date(field("estimated_ship_date"), "yyyy-MM-dd").alias("ship_date"),
            products.alias("products"),
            F.sha2(F.to_json(F.struct(*silver.columns)), 256).alias("row"),
        )
    )
    newest = top.groupBy("order_id").agg(F.max("latest").alias("latest"))
    lines = top.join(newest, ["order_id", "latest"]).dropDuplicates(["order_id", "row"]).select("warehouse_code", "ship_date", "order_id", F.explode("products").alias("product"))
    units = F.when(F.col("product.qty").rlike(r"^-?\d+$"), F.col("product.qty").try_cast("bigint"))
    per_order = (
        lines.select("warehouse_code", "ship_date", F.col("product.sku").alias("sku"), "order_id", F.coalesce(units, F.lit(0)).alias("units"))
        .where("warehouse_code is not null and ship_date is not null and sku is not null")
        .groupBy("warehouse_code", "ship_date", "sku", "order_id")
        .agg(F.sum("units").alias("units"))
    )
    return per_order.groupBy("warehouse_code", "ship_date", "sku").agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"))
