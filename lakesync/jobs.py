"""Job entry points over a folder of lake tables.

Each function takes a SparkSession and ``root``, the folder holding the
lake's Parquet tables (``<root>/<name>.parquet``), and returns the job's
result as a DataFrame.  Jobs that write (quarantine rows, extracted pages)
write under a new folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.operators import changes
from lakesync.plans import feeds, journeys, recommendations, replication, requests, shipments, versions
from lakesync.plans.silver import bronze_from_records
from lakesync.plans.silver import recommendation_history as build_history
from lakesync.session import pin_utc, run_dir
from lakesync.sinks.segments import read_replica
from lakesync.sinks.tables import append_rows, drop_table_entry, register_table, snapshot_overwrite, table_exists, table_properties
from lakesync.sources.lake import read_table
from lakesync.streaming import bursts
from lakesync.streaming.files import NO_AGE_LIMIT

# The run the lake's tables describe: replication runs on AS_OF, and the
# request log was loaded by a run at RUN_TIME.
AS_OF = "2024-05-31"
RUN_TIME = "2024-06-01 00:00:00"
# Key-set paging as the incremental extract runs it.
PAGE_AFTER = 0
PAGE_SIZE = 300_000
EXTRACT_PAGE_SIZE = 10_000
LOOKBACK_DAYS = 1


def silver(spark: SparkSession, root: str, fields=None) -> DataFrame:
    """The recommendation history over every landed request record."""
    bronze = bronze_from_records(read_table(spark, root, "recommendation_requests"), RUN_TIME)
    return build_history(bronze, fields=fields)


def recommendation_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per recommendation of every landed request (the silver table)."""
    return silver(spark, root)


def approx_distinct_orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct orders with recommendations per customer."""
    return recommendations.approx_distinct_orders_per_customer(silver(spark, root, recommendations.FIELDS["approx_distinct_orders_per_customer"]))


def box_fill_ratio(spark: SparkSession, root: str) -> DataFrame:
    """How full recommended boxes are, per box SKU."""
    return recommendations.box_fill_ratio(silver(spark, root, recommendations.FIELDS["box_fill_ratio"]))


def candidates_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of candidate recommendations per request and order."""
    return recommendations.candidates_per_order(silver(spark, root, recommendations.FIELDS["candidates_per_order"]))


def carrier_mix_rank1(spark: SparkSession, root: str) -> DataFrame:
    """Each carrier's share of a customer's top-ranked recommendations."""
    return recommendations.carrier_mix_rank1(silver(spark, root, recommendations.FIELDS["carrier_mix_rank1"]))


def daily_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and recommendations per customer, request type and day."""
    return recommendations.daily_request_counts(silver(spark, root, recommendations.FIELDS["daily_request_counts"]))


def dry_ice_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Daily dry ice volume of top-ranked recommendations per warehouse."""
    return recommendations.dry_ice_by_warehouse(silver(spark, root, recommendations.FIELDS["dry_ice_by_warehouse"]))


def lane_transit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Promised transit days per carrier service and postal lane."""
    return recommendations.lane_transit_stats(silver(spark, root, recommendations.FIELDS["lane_transit_stats"]))


def order_weight_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of order weight per customer."""
    return recommendations.order_weight_quantiles(silver(spark, root, recommendations.FIELDS["order_weight_quantiles"]))


def recommendation_flips(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose top-ranked carrier service changed between requests."""
    return recommendations.recommendation_flips(silver(spark, root, recommendations.FIELDS["recommendation_flips"]))


def top_box_skus(spark: SparkSession, root: str) -> DataFrame:
    """The five most recommended box SKUs per warehouse."""
    return recommendations.top_box_skus(silver(spark, root, recommendations.FIELDS["top_box_skus"]))


def weather_impact_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and share of weather-affected recommendations."""
    return recommendations.weather_impact_daily(silver(spark, root, recommendations.FIELDS["weather_impact_daily"]))


def weekend_delivery_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of top-ranked recommendations relying on weekend delivery."""
    return recommendations.weekend_delivery_share(silver(spark, root, recommendations.FIELDS["weekend_delivery_share"]))


def latest_recommendation_per_order(spark: SparkSession, root: str) -> DataFrame:
    """For each order, the top-ranked recommendation from its most recent request."""
    fields = recommendations.FIELDS["latest_recommendation_per_order"]
    return recommendations.latest_recommendation_per_order(silver(spark, root, fields))


def product_demand_daily(spark: SparkSession, root: str) -> DataFrame:
    """Units of each product per warehouse and ship date."""
    return recommendations.product_demand_daily(silver(spark, root))


def _latest_with_promise(spark: SparkSession, root: str) -> DataFrame:
    fields = recommendations.FIELDS["latest_recommendation_per_order"]
    return recommendations.latest_top_recommendations(silver(spark, root, fields), ["carrier_time_in_transit"])


def recommendation_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, how often shipments followed the latest top recommendation."""
    return recommendations.recommendation_adherence(
        latest_recommendation_per_order(spark, root), read_table(spark, root, "shipments")
    )


def transit_promise_gap(spark: SparkSession, root: str) -> DataFrame:
    """Promised against actual transit days per carrier service."""
    return recommendations.transit_promise_gap(_latest_with_promise(spark, root), read_table(spark, root, "shipments"))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recommendation_requests")


def dedupe_request_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per request id, keeping the earliest delivery."""
    return requests.dedupe_request_deliveries(_records(spark, root))


def hourly_request_load(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC hour with the busiest customer's share."""
    return requests.hourly_request_load(_records(spark, root))


def late_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Late request files per customer and arrival day."""
    return requests.late_request_report(_records(spark, root))


def request_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Files, records, repeats and re-deliveries per customer and day folder."""
    return requests.request_file_audit(_records(spark, root))


def merchant_request_activity(spark: SparkSession, root: str) -> DataFrame:
    """Request volume and last request time per merchant."""
    return requests.merchant_request_activity(read_table(spark, root, "merchants"), _records(spark, root))


def quarantine_bad_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write each failing request record with its reason to a quarantine table."""
    location = run_dir(spark, "quarantine")
    requests.quarantine_bad_requests(_records(spark, root)).write.parquet(location)
    return spark.read.parquet(location)


def failed_request_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily failed API calls per endpoint and status."""
    return feeds.failed_request_summary(read_table(spark, root, "failed_requests"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """When each field of the failed-request feed first appeared."""
    return feeds.schema_drift_report(read_table(spark, root, "failed_requests"))


def sync_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily store-sync health per environment."""
    return feeds.sync_health_daily(read_table(spark, root, "sync_requests"))


def sync_store_last_success(spark: SparkSession, root: str) -> DataFrame:
    """Last successful sync per store and failures since."""
    return feeds.sync_store_last_success(read_table(spark, root, "sync_requests"))


def sync_errors(spark: SparkSession, root: str) -> DataFrame:
    """One row per store-sync error message."""
    return feeds.sync_errors(read_table(spark, root, "sync_requests"))


def sync_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods whose orders no successful store sync fetched."""
    return feeds.sync_coverage_gaps(read_table(spark, root, "sync_requests"))


def failure_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of failed API calls per endpoint and merchant, kept up to date by a stream."""
    pin_utc(spark)
    # A pattern, because the file source takes a plain path for a folder and the table may be one file.
    feed = spark.readStream.schema(bursts.FEED).option("maxFileAge", NO_AGE_LIMIT).parquet(f"{root.rstrip('/')}/{{failed_requests}}.parquet")
    return bursts.track_bursts(feed, run_dir(spark, "failure-bursts"))


def shipment_info_latency(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p95 latency and error counts of shipment-info calls."""
    return feeds.shipment_info_latency(read_table(spark, root, "shipment_info_requests"))


def offset_to_local(spark: SparkSession, root: str) -> DataFrame:
    """Shipment milestones as local wall-clock times."""
    return shipments.milestones_local(read_table(spark, root, "shipments"))


def shipment_milestone_durations(spark: SparkSession, root: str) -> DataFrame:
    """Hours between shipment milestones."""
    return shipments.shipment_milestone_durations(read_table(spark, root, "shipments"))


def on_time_ship_rate(spark: SparkSession, root: str) -> DataFrame:
    """Weekly on-time ship rate per warehouse."""
    return shipments.on_time_ship_rate(read_table(spark, root, "shipments"))


def shipment_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live shipments per customer and status."""
    return shipments.shipment_status_counts(read_table(spark, root, "shipments"))


def shipments_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Shipments with merchant and integration names."""
    return shipments.shipments_enriched(
        read_table(spark, root, "shipments"),
        read_table(spark, root, "merchants"),
        read_table(spark, root, "integrations"),
    )


def integration_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """One row per integration and required field."""
    return shipments.integration_required_fields(read_table(spark, root, "integrations"))


def _recent_orders(spark: SparkSession, root: str, days_back: int = LOOKBACK_DAYS) -> DataFrame:
    return changes.modified_since(read_table(spark, root, "shop_orders"), "modified_datetime", AS_OF, days_back)


def keyset_page(spark: SparkSession, root: str) -> DataFrame:
    """The first page of recently changed orders above the starting cursor."""
    return changes.keyset_page(_recent_orders(spark, root), "id", after=PAGE_AFTER, size=PAGE_SIZE)


def paged_orders_extract(spark: SparkSession, root: str) -> DataFrame:
    """All recently changed orders, extracted page by page with a moving cursor."""
    return replication.extract_pages(
        spark, _recent_orders(spark, root), run_dir(spark, "pages"), "id", EXTRACT_PAGE_SIZE, PAGE_AFTER
    )


def replica_max_key(spark: SparkSession, root: str) -> DataFrame:
    """The orders replica's numeric high-water mark."""
    return changes.max_key(read_table(spark, root, "orders_replica"), "id")


def replica_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every order id classified as missing, orphan, stale or same."""
    return replication.replica_reconciliation(
        read_table(spark, root, "shop_orders"), read_table(spark, root, "orders_replica"), AS_OF, LOOKBACK_DAYS
    )


def order_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Changed orders by old and new status."""
    return replication.order_change_summary(
        read_table(spark, root, "shop_orders"), read_table(spark, root, "orders_replica")
    )


# Replicas are published as ``lake.<source table>``; each run writes its new
# table versions under a new folder of the shared checkpoint folder.
LAKE_DB = "lake"
# Where the lake's replica of each incremental table is kept in ``root``.
EXISTING_REPLICAS = {"shop_orders": "orders_replica", "carrier_ziptable": "carrier_ziptable_replica"}
CATCH_UP_DAYS = 4


def _lake_root(spark: SparkSession) -> str:
    return run_dir(spark, "lake")


# Table property with the stored replica that a replica started from.
STARTED_FROM = "replica.started_from"


def _replica(spark: SparkSession, root: str, name: str, db: str) -> str:
    """The replica of a source table that ``db`` keeps.

    The first run starts from the replica stored in ``root``; later runs go on
    from what earlier ones merged.  Only another ``root`` starts it anew.
    """
    replica, start = f"{db}.{name}", f"{root.rstrip('/')}/{EXISTING_REPLICAS[name]}.parquet"
    if not table_exists(spark, replica) or table_properties(spark, replica).get(STARTED_FROM) != start:
        drop_table_entry(spark, replica)
        register_table(spark, replica, start, _lake_root(spark))
        spark.sql(f"ALTER TABLE {replica} SET TBLPROPERTIES ('{STARTED_FROM}' = '{start}')")
    return replica


def _snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    replica = f"{LAKE_DB}.{name}"
    replication.snapshot_table(
        spark, read_table(spark, root, name), replication.PLATFORM_SPECS[name], replica, _lake_root(spark)
    )
    return spark.table(replica)


def snapshot_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Text snapshot of merchants with its nine allow-listed columns."""
    return _snapshot(spark, root, "merchants")


def snapshot_integrations(spark: SparkSession, root: str) -> DataFrame:
    """Text snapshot of integrations, NULL required fields stored as ''."""
    return _snapshot(spark, root, "integrations")


def snapshot_warehouses_carriers(spark: SparkSession, root: str) -> DataFrame:
    """Text snapshot of warehouses_carriers with the integration id pinned to text."""
    return _snapshot(spark, root, "warehouses_carriers")


def snapshot_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Text snapshot of all shipment columns, offset texts untouched."""
    return _snapshot(spark, root, "shipments")


def _incremental(spark: SparkSession, root: str, name: str, db: str, as_of: str, days_back: int) -> DataFrame:
    replica = _replica(spark, root, name, db)
    source = read_table(spark, root, name)
    replication.replicate_incremental(spark, source, replica, _lake_root(spark), as_of, days_back)
    return read_replica(spark, replica)


def replicate_orders_incremental(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Upsert orders changed since midnight one day before the run date."""
    return _incremental(spark, root, "shop_orders", f"{LAKE_DB}_daily", as_of, LOOKBACK_DAYS)


def replicate_orders_catch_up(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Upsert orders changed in the last four days, after an outage."""
    return _incremental(spark, root, "shop_orders", f"{LAKE_DB}_catch_up", as_of, CATCH_UP_DAYS)


def replicate_carrier_ziptable(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Upsert carrier zip rows changed since midnight one day before the run date."""
    return _incremental(spark, root, "carrier_ziptable", f"{LAKE_DB}_daily", as_of, LOOKBACK_DAYS)


def upsert_all_orders(spark: SparkSession, root: str) -> DataFrame:
    """Merge every source order into the replica."""
    replica = _replica(spark, root, "shop_orders", f"{LAKE_DB}_repair")
    replication.upsert_all(spark, read_table(spark, root, "shop_orders"), replica, _lake_root(spark))
    return read_replica(spark, replica)


def replicate_schema(spark: SparkSession, root: str) -> DataFrame:
    """Replicate every application table of the source catalog; returns the run report.

    Where dropped replicas still lie is added to ``lake.dropped_replicas``.
    """
    _replica(spark, root, "shop_orders", LAKE_DB)

    def read_source(name: str) -> DataFrame:
        return read_table(spark, root, name)

    lake = _lake_root(spark)
    run = replication.replicate_schema(spark, read_table(spark, root, "source_tables"), read_source, LAKE_DB, lake, AS_OF)
    if not run.dropped.isEmpty():
        append_rows(spark, run.dropped, f"{LAKE_DB}.dropped_replicas", lake)
    return run.report


#: When the stored orders replica was last refreshed: its rows hold from then on.
REPLICA_REFRESHED = "2024-05-28"


def orders_version_history(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Every version of each order with its validity, brought up to the source's state at ``as_of``.

    The first run starts from the stored replica; later ones go on from what
    the table holds.  Closed and new versions appear in one switch of the table.
    """
    history, start = f"{LAKE_DB}_history.shop_orders", f"{root.rstrip('/')}/{EXISTING_REPLICAS['shop_orders']}.parquet"
    if table_exists(spark, history) and table_properties(spark, history).get(STARTED_FROM) == start:
        so_far = spark.table(history)
    else:
        drop_table_entry(spark, history)
        so_far = versions.first_versions(read_table(spark, root, EXISTING_REPLICAS["shop_orders"]), REPLICA_REFRESHED)
    after = versions.next_versions(so_far, read_table(spark, root, "shop_orders"), as_of)
    snapshot_overwrite(spark, after, history, _lake_root(spark), skip_empty=False)
    spark.sql(f"ALTER TABLE {history} SET TBLPROPERTIES ('{STARTED_FROM}' = '{start}')")
    return spark.table(history)


def order_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each day's new orders and how many reached each stage."""
    return journeys.order_funnel_daily(read_table(spark, root, "shop_orders"), _records(spark, root), read_table(spark, root, "shipments"))


def shipped_candidate_rank(spark: SparkSession, root: str) -> DataFrame:
    """Which ranked candidate of the last recommendation was shipped."""
    return journeys.shipped_candidate_rank(read_table(spark, root, "shipments"), _records(spark, root))


def failed_recommendations_to_replay(spark: SparkSession, root: str) -> DataFrame:
    """Orders to request again after failed recommendation calls."""
    return journeys.failed_recommendations_to_replay(read_table(spark, root, "failed_requests"), _records(spark, root))


def order_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each order's events in order of time."""
    tables = (read_table(spark, root, name) for name in ("shop_orders", "recommendation_requests", "failed_requests", "shipments"))
    return journeys.order_event_timeline(*tables)
