"""Reference SQL (DuckDB) stating what the reports return, used to test them.

Each constant is a complete query over the lake's tables registered as views
under their names.  ``_SILVER`` expands the request log into one row per
recommendation the same way the silver build does: a bare object counts as a
one-element list, a list with any element that is not an object or null
yields nothing, and a null element yields a row of NULL fields.  Request
times are read as instants: with a ``Z`` or offset they are converted to
UTC, otherwise the text is read as UTC.
"""

from lakesync.functions.json import RECOMMENDATION_FIELDS


def _ts(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
        f"THEN TRY_CAST({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE TRY_CAST({expr} AS TIMESTAMP) END"
    )


_FIELDS = ",\n    ".join(
    f"CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.\"{f}\"') END AS {f}"
    for f in RECOMMENDATION_FIELDS
)

_SILVER = f"""
WITH req AS (
  SELECT r.*, CASE WHEN json_valid(orders) THEN orders::JSON END AS j
  FROM recommendation_requests r
), arr AS (
  SELECT req.*,
    CASE WHEN json_type(j) = 'OBJECT' THEN [j]
         WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
    END AS items
  FROM req
), ok AS (
  SELECT * FROM arr
  WHERE items IS NOT NULL
    AND list_bool_and(list_transform(items, lambda x: json_type(x) IN ('OBJECT', 'NULL'))) IS NOT FALSE
), silver AS (
  SELECT
    json_type(e) = 'OBJECT' AS has_rec,
    {_FIELDS},
    profile_id, use_profile, config, features, async_origin,
    {_ts('"timestamp"')} AS ts,
    file_path AS input_file_name,
    split_part(file_path, '/', -1) AS request_id,
    split_part(file_path, '/', 7) AS customer_id,
    split_part(file_path, '/', 9) AS request_type
  FROM ok, unnest(items) AS u(e)
)
"""

BOX_FILL_RATIO = _SILVER + """
, f AS (
  SELECT box_sku,
    CASE WHEN TRY_CAST(box_volume_usable AS DOUBLE) > 0
         THEN TRY_CAST(product_volume AS DOUBLE) / TRY_CAST(box_volume_usable AS DOUBLE) END AS fill
  FROM silver WHERE box_sku IS NOT NULL
)
SELECT box_sku, count(*) AS recommendations, count(fill) AS measured, avg(fill) AS avg_fill,
       count(*) FILTER (WHERE fill > 1) AS overfull
FROM f GROUP BY box_sku
"""

CARRIER_MIX_RANK1 = _SILVER + """
, c AS (
  SELECT customer_id, carrier_code, count(*) AS rank1_count
  FROM silver WHERE recommendation_rank = '1' GROUP BY customer_id, carrier_code
)
SELECT customer_id, carrier_code, rank1_count,
       rank1_count / sum(rank1_count) OVER (PARTITION BY customer_id) AS share
FROM c
"""

DAILY_REQUEST_COUNTS = _SILVER + """
SELECT customer_id, request_type, CAST(ts AS DATE) AS request_date,
       count(DISTINCT request_id) AS requests, count(*) AS recommendations
FROM silver GROUP BY ALL
"""

DRY_ICE_BY_WAREHOUSE = _SILVER + """
, r AS (
  SELECT warehouse_code, TRY_CAST(estimated_ship_date AS DATE) AS ship_date, order_id,
         TRY_CAST(dry_ice_volume AS DOUBLE) AS dry_ice, order_perishability_id
  FROM silver
  WHERE recommendation_rank = '1' AND warehouse_code IS NOT NULL
    AND regexp_full_match(estimated_ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT warehouse_code, ship_date, count(DISTINCT order_id) AS orders,
       coalesce(sum(dry_ice), 0) AS dry_ice_volume,
       count(DISTINCT order_id) FILTER (WHERE order_perishability_id IS NOT NULL) AS perishable_orders
FROM r WHERE ship_date IS NOT NULL GROUP BY ALL
"""

LANE_TRANSIT_STATS = _SILVER + """
, l AS (
  SELECT carrier_service_code,
    substr(CASE WHEN regexp_full_match(origin_postal_code, '[0-9]+') AND length(origin_postal_code) < 5
                THEN lpad(origin_postal_code, 5, '0') ELSE origin_postal_code END, 1, 3) AS origin3,
    substr(CASE WHEN regexp_full_match(destination_postal_code, '[0-9]+') AND length(destination_postal_code) < 5
                THEN lpad(destination_postal_code, 5, '0') ELSE destination_postal_code END, 1, 3) AS dest3,
    TRY_CAST(carrier_time_in_transit AS DOUBLE) AS transit
  FROM silver
)
SELECT carrier_service_code, origin3, dest3, count(*) AS recommendations,
       avg(transit) AS avg_transit_days, max(transit) AS max_transit_days
FROM l
WHERE carrier_service_code IS NOT NULL AND origin3 IS NOT NULL AND dest3 IS NOT NULL AND transit IS NOT NULL
GROUP BY ALL
"""

LATEST_RECOMMENDATION_PER_ORDER = _SILVER + """
SELECT order_id, customer_id, request_id, ts AS "timestamp", carrier_code, carrier_service_code,
       box_sku, estimated_ship_date, estimated_delivery_date
FROM silver
WHERE recommendation_rank = '1' AND order_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY order_id ORDER BY ts DESC, request_id DESC, input_file_name DESC,
  customer_id DESC, carrier_code DESC, carrier_service_code DESC, box_sku DESC,
  estimated_ship_date DESC, estimated_delivery_date DESC) = 1
"""

RECOMMENDATION_FLIPS = _SILVER + """
SELECT order_id, count(DISTINCT request_id) AS requests,
       count(DISTINCT carrier_service_code) AS services,
       count(DISTINCT carrier_service_code) > 1 AS changed
FROM silver WHERE recommendation_rank = '1' AND order_id IS NOT NULL GROUP BY order_id
"""

TOP_BOX_SKUS = _SILVER + """
, c AS (
  SELECT warehouse_code, box_sku, count(*) AS recommendations
  FROM silver WHERE warehouse_code IS NOT NULL AND box_sku IS NOT NULL GROUP BY ALL
)
SELECT warehouse_code, CAST(rank AS INTEGER) AS rank, box_sku, recommendations FROM (
  SELECT *, row_number() OVER (PARTITION BY warehouse_code ORDER BY recommendations DESC, box_sku) AS rank FROM c
) WHERE rank <= 5
"""

WEATHER_IMPACT_DAILY = _SILVER + """
, w AS (
  SELECT CAST(ts AS DATE) AS request_date, coalesce(lower(weather_impact) = 'true', false) AS impacted,
         TRY_CAST(weather_impact_total AS DOUBLE) AS total
  FROM silver WHERE ts IS NOT NULL AND has_rec
)
SELECT request_date, count(*) AS recommendations, count(*) FILTER (WHERE impacted) AS impacted,
       count(*) FILTER (WHERE impacted) / count(*) AS share,
       avg(total) FILTER (WHERE impacted) AS avg_impact_total
FROM w GROUP BY request_date
"""

WEEKEND_DELIVERY_SHARE = _SILVER + """
, w AS (
  SELECT CAST(ts AS DATE) AS request_date,
         coalesce(lower(saturday_delivery) = 'true', false) AS sat,
         coalesce(lower(sunday_delivery) = 'true', false) AS sun
  FROM silver WHERE recommendation_rank = '1' AND ts IS NOT NULL
)
SELECT request_date, count(*) AS rank1, count(*) FILTER (WHERE sat) AS saturday,
       count(*) FILTER (WHERE sun) AS sunday, count(*) FILTER (WHERE sat OR sun) / count(*) AS share
FROM w GROUP BY request_date
"""

_FIRST = """
WITH ranked AS (
  SELECT *, split_part(file_path, '/', -1) AS request_id,
    row_number() OVER (PARTITION BY split_part(file_path, '/', -1)
                       ORDER BY file_modified, file_path, orders, "timestamp") AS rn
  FROM recommendation_requests
), first AS (SELECT * FROM ranked WHERE rn = 1)
"""

DEDUPE_REQUEST_DELIVERIES = _FIRST + """
, counts AS (
  SELECT split_part(file_path, '/', -1) AS request_id, count(DISTINCT file_path) AS deliveries, count(*) AS records
  FROM recommendation_requests GROUP BY 1
)
SELECT f.request_id, split_part(f.file_path, '/', 7) AS customer_id, split_part(f.file_path, '/', 9) AS request_type,
       f.file_path AS input_file_name, f.file_modified, f.orders, f."timestamp", c.deliveries, c.records
FROM first f JOIN counts c USING (request_id)
"""

HOURLY_REQUEST_LOAD = _FIRST + f"""
, h AS (
  SELECT date_trunc('hour', {_ts('"timestamp"')}) AS hour, split_part(file_path, '/', 7) AS customer_id
  FROM first
), c AS (
  SELECT hour, customer_id, count(*) AS n FROM h WHERE hour IS NOT NULL GROUP BY ALL
)
SELECT hour, sum(n) AS requests, arg_min(customer_id, (-n, customer_id)) AS top_customer,
       max(n) / sum(n) AS top_share
FROM c GROUP BY hour
"""

LATE_REQUEST_REPORT = f"""
WITH f AS (
  SELECT file_path, min(file_modified) AS file_modified,
         max(epoch_us(file_modified) - epoch_us({_ts('"timestamp"')})) / 3600000000.0 AS delay
  FROM recommendation_requests GROUP BY file_path
)
SELECT split_part(file_path, '/', 7) AS customer_id, CAST(file_modified AS DATE) AS arrival_date,
       count(*) AS files, count(*) FILTER (WHERE delay > 24) AS late_files, max(delay) AS max_delay_hours
FROM f GROUP BY ALL
"""

REQUEST_FILE_AUDIT = """
WITH rows AS (
  SELECT file_path, count(*) AS n FROM recommendation_requests GROUP BY ALL
), d AS (
  SELECT file_path, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM recommendation_requests) GROUP BY file_path
), files AS (
  SELECT r.file_path, r.n AS records, d.distinct_records,
    split_part(r.file_path, '/', 7) AS customer_id,
    TRY_CAST(split_part(r.file_path, '/', 10) || '-' || split_part(r.file_path, '/', 11) || '-' || split_part(r.file_path, '/', 12) AS DATE) AS folder_date,
    split_part(r.file_path, '/', -1) AS request_id
  FROM (SELECT file_path, sum(n) AS n FROM rows GROUP BY file_path) r JOIN d USING (file_path)
), flagged AS (
  SELECT *, folder_date > min(folder_date) OVER (PARTITION BY request_id) AS redelivered FROM files
)
SELECT customer_id, folder_date, count(*) AS files, sum(records) AS records,
       sum(records) - sum(distinct_records) AS repeated_records,
       count(*) FILTER (WHERE redelivered) AS redelivered_files
FROM flagged GROUP BY ALL
"""

MERCHANT_REQUEST_ACTIVITY = f"""
WITH a AS (
  SELECT split_part(file_path, '/', 7) AS customer_id, count(DISTINCT split_part(file_path, '/', -1)) AS requests,
         max({_ts('"timestamp"')}) AS last_request
  FROM recommendation_requests GROUP BY 1
)
SELECT m.id, regexp_replace(m.name, '^\\s+|\\s+$', '', 'g') AS name, m.is_active,
       coalesce(a.requests, 0) AS requests, a.last_request
FROM merchants m LEFT JOIN a ON CAST(m.id AS VARCHAR) = a.customer_id
"""

FAILED_REQUEST_SUMMARY = f"""
SELECT endpoint, CAST({_ts('"requestTime"')} AS DATE) AS request_date, "statusCode",
       count(*) AS failures, count("retryCount") AS with_retry, coalesce(sum("retryCount"), 0) AS retries,
       count(*) FILTER (WHERE regexp_matches("errorMessage", '[\\r\\n]')) AS long_messages
FROM failed_requests GROUP BY ALL
"""

SCHEMA_DRIFT_REPORT = """
WITH f AS (
  SELECT *, TRY_CAST(split_part(file_path, '/', 8) || '-' || split_part(file_path, '/', 9) || '-' || split_part(file_path, '/', 10) AS DATE) AS day
  FROM failed_requests
)
SELECT 'endpoint' AS field, min(day) FILTER (WHERE endpoint IS NOT NULL) AS first_day, count(endpoint) AS rows_with_field FROM f
UNION ALL SELECT 'requestTime', min(day) FILTER (WHERE "requestTime" IS NOT NULL), count("requestTime") FROM f
UNION ALL SELECT 'statusCode', min(day) FILTER (WHERE "statusCode" IS NOT NULL), count("statusCode") FROM f
UNION ALL SELECT 'errorMessage', min(day) FILTER (WHERE "errorMessage" IS NOT NULL), count("errorMessage") FROM f
UNION ALL SELECT 'requestBody', min(day) FILTER (WHERE "requestBody" IS NOT NULL), count("requestBody") FROM f
UNION ALL SELECT 'retryCount', min(day) FILTER (WHERE "retryCount" IS NOT NULL), count("retryCount") FROM f
UNION ALL SELECT 'clientVersion', min(day) FILTER (WHERE "clientVersion" IS NOT NULL), count("clientVersion") FROM f
"""

SYNC_HEALTH_DAILY = f"""
SELECT lower(trim(env)) AS env, CAST({_ts('"requestTime"')} AS DATE) AS request_date, count(*) AS calls,
       count(*) FILTER (WHERE "responseDetails"."statusCode" IS NULL OR "responseDetails"."statusCode" <> 200) AS failures,
       coalesce(sum("responseDetails"."responseText"."details"."ordersFetched"), 0) AS fetched,
       coalesce(sum("responseDetails"."responseText"."details"."ordersCreated"), 0) AS created,
       coalesce(sum("responseDetails"."responseText"."details"."ordersSkipped"), 0) AS skipped
FROM sync_requests GROUP BY ALL
"""

SYNC_STORE_LAST_SUCCESS = f"""
WITH c AS (
  SELECT "requestParams"."storeId" AS store_id, {_ts('"requestTime"')} AS t,
         coalesce("responseDetails"."statusCode" = 200, false) AS ok
  FROM sync_requests
), k AS (SELECT * FROM c WHERE store_id IS NOT NULL AND t IS NOT NULL),
s AS (SELECT store_id, count(*) AS calls, max(t) FILTER (WHERE ok) AS last_success FROM k GROUP BY store_id)
SELECT s.store_id, s.calls, s.last_success,
       (SELECT count(*) FROM k WHERE k.store_id = s.store_id AND NOT k.ok
          AND (s.last_success IS NULL OR k.t > s.last_success)) AS failures_since
FROM s
"""

SYNC_ERRORS = """
SELECT file_path AS input_file_name, "requestParams"."storeId" AS store_id,
       CAST(generate_subscripts("responseDetails"."responseText"."details"."errors", 1) - 1 AS INTEGER) AS position,
       unnest("responseDetails"."responseText"."details"."errors") AS error
FROM sync_requests
"""

_LOCAL = "TRY_CAST(substr({c}, 1, 26) AS TIMESTAMP)"

OFFSET_TO_LOCAL = "SELECT id, " + ", ".join(
    f"{_LOCAL.format(c=c)} AS {c}"
    for c in ("label_created_dttm", "label_printed_dttm", "shipped_dttm", "out_for_delivery_dttm",
              "delivered_dttm", "exception_dttm", "canceled_dttm")
) + " FROM shipments"

_INSTANT = "TRY_CAST(substr({c}, 1, 26) || substr({c}, 29) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"

SHIPMENT_MILESTONE_DURATIONS = f"""
SELECT id,
  (epoch_us({_INSTANT.format(c='shipped_dttm')}) - epoch_us({_INSTANT.format(c='label_created_dttm')})) / 3600000000.0 AS hours_to_ship,
  (epoch_us({_INSTANT.format(c='delivered_dttm')}) - epoch_us({_INSTANT.format(c='shipped_dttm')})) / 3600000000.0 AS hours_to_deliver,
  (epoch_us({_INSTANT.format(c='exception_dttm')}) - epoch_us({_INSTANT.format(c='label_created_dttm')})) / 3600000000.0 AS hours_to_exception
FROM shipments
"""

ON_TIME_SHIP_RATE = f"""
WITH s AS (
  SELECT warehouse_id, CAST(date_trunc('week', estimated_ship_date) AS DATE) AS week_start,
         CAST({_LOCAL.format(c='shipped_dttm')} AS DATE) <= estimated_ship_date AS on_time
  FROM shipments WHERE NOT is_deleted AND shipped_dttm IS NOT NULL
)
SELECT warehouse_id, week_start, count(*) AS shipped, count(*) FILTER (WHERE on_time) AS on_time,
       count(*) FILTER (WHERE on_time) / count(*) AS rate
FROM s GROUP BY ALL
"""

SHIPMENT_STATUS_COUNTS = """
SELECT customer_id, status, count(*) AS shipments, sum(weight) AS total_weight, count(tracking_number) AS tracked
FROM shipments WHERE is_deleted IS DISTINCT FROM true GROUP BY ALL
"""

SHIPMENTS_ENRICHED = """
SELECT s.id, s.customer_id, s.order_id, s.carrier_code, s.status,
       regexp_replace(m.name, '^\\s+|\\s+$', '', 'g') AS merchant_name, m.is_active AS merchant_active,
       i.name AS integration_name
FROM shipments s LEFT JOIN merchants m ON m.id = s.customer_id LEFT JOIN integrations i ON i.id = s.integration_id
"""

INTEGRATION_REQUIRED_FIELDS = """
WITH p AS (
  SELECT id AS integration_id, trim(u.piece) AS field, u.pos
  FROM integrations, unnest(string_split(required_fields, ',')) WITH ORDINALITY AS u(piece, pos)
)
SELECT integration_id, field, CAST(min(pos) AS INTEGER) AS position FROM p WHERE field <> '' GROUP BY ALL
"""

_RECENT = "FROM shop_orders WHERE modified_datetime >= TIMESTAMP '2024-05-30 00:00:00'"

KEYSET_PAGE = f"SELECT * {_RECENT} AND id > 0 ORDER BY id LIMIT 300000"

PAGED_ORDERS_EXTRACT = f"""
SELECT CAST((row_number() OVER (ORDER BY id) - 1) // 10000 + 1 AS INTEGER) AS page, * {_RECENT} AND id > 0
"""

REPLICA_MAX_KEY = "SELECT max(TRY_CAST(id AS BIGINT)) AS max_id FROM orders_replica"

_SOURCE_TEXT = """
  SELECT CAST(id AS VARCHAR) AS id, CAST(customer_id AS VARCHAR) AS customer_id, order_number,
         CAST(warehouse_id AS VARCHAR) AS warehouse_id, status, CAST(order_weight AS VARCHAR) AS order_weight,
         destination_postal_code, CAST(added_datetime AS VARCHAR) AS added_datetime,
         CAST(modified_datetime AS VARCHAR) AS modified_datetime, CAST(is_deleted AS VARCHAR) AS is_deleted
"""

_DIFFERS = " OR ".join(
    f"s.{c} IS DISTINCT FROM r.{c}"
    for c in ("customer_id", "order_number", "warehouse_id", "status", "order_weight",
              "destination_postal_code", "added_datetime", "modified_datetime", "is_deleted")
)

REPLICA_RECONCILIATION = f"""
WITH s AS ({_SOURCE_TEXT}, modified_datetime >= TIMESTAMP '2024-05-30 00:00:00' AS recent, id AS k FROM shop_orders),
r AS (SELECT *, TRY_CAST(id AS BIGINT) AS k FROM orders_replica)
SELECT coalesce(s.k, r.k) AS id,
  CASE WHEN r.k IS NULL THEN 'missing' WHEN s.k IS NULL THEN 'orphan'
       WHEN {_DIFFERS} THEN 'stale' ELSE 'same' END AS state,
  CASE WHEN s.k IS NULL THEN NULL ELSE coalesce(s.recent, false) END AS in_lookback
FROM s FULL OUTER JOIN r ON s.k = r.k
"""

ORDER_CHANGE_SUMMARY = f"""
WITH s AS ({_SOURCE_TEXT}, is_deleted AS deleted_now, id AS k FROM shop_orders),
r AS (SELECT *, TRY_CAST(id AS BIGINT) AS k FROM orders_replica)
SELECT r.status AS old_status, s.status AS new_status, count(*) AS orders, count(*) FILTER (WHERE s.deleted_now) AS deleted
FROM s JOIN r ON s.k = r.k WHERE {_DIFFERS} GROUP BY ALL
"""

_UPSERT = """
WITH changed AS ({source} {where}),
kept AS (SELECT * FROM orders_replica r WHERE TRY_CAST(r.id AS BIGINT) IS NULL
         OR TRY_CAST(r.id AS BIGINT) NOT IN (SELECT CAST(id AS BIGINT) FROM changed))
SELECT * FROM kept UNION ALL SELECT * FROM changed
"""

REPLICATE_ORDERS_INCREMENTAL = _UPSERT.format(
    source=_SOURCE_TEXT, where="FROM shop_orders WHERE modified_datetime >= TIMESTAMP '2024-05-30 00:00:00'"
)
REPLICATE_ORDERS_CATCH_UP = _UPSERT.format(
    source=_SOURCE_TEXT, where="FROM shop_orders WHERE modified_datetime >= TIMESTAMP '2024-05-27 00:00:00'"
)
UPSERT_ALL_ORDERS = _UPSERT.format(source=_SOURCE_TEXT, where="FROM shop_orders")

SNAPSHOT_MERCHANTS = """
SELECT CAST(id AS VARCHAR) AS id, guid_id, name, description, folder_path_name,
       CAST(added_datetime AS VARCHAR) AS added_datetime, CAST(modified_datetime AS VARCHAR) AS modified_datetime,
       CAST(is_active AS VARCHAR) AS is_active, CAST(is_deleted AS VARCHAR) AS is_deleted
FROM merchants
"""

SNAPSHOT_EMPTY_SOURCE_GUARD = SNAPSHOT_MERCHANTS

SNAPSHOT_INTEGRATIONS = """
SELECT CAST(id AS VARCHAR) AS id, name, coalesce(required_fields, '') AS required_fields,
       CAST(added_datetime AS VARCHAR) AS added_datetime, CAST(modified_datetime AS VARCHAR) AS modified_datetime
FROM integrations
"""

SNAPSHOT_WAREHOUSES_CARRIERS = """
SELECT CAST(id AS VARCHAR) AS id, CAST(warehouse_id AS VARCHAR) AS warehouse_id, warehouse_code,
       CAST(customers_integrations_id AS VARCHAR) AS customers_integrations_id, carrier_code, carrier_service_code,
       CAST(is_enabled AS VARCHAR) AS is_enabled, CAST(modified_datetime AS VARCHAR) AS modified_datetime
FROM warehouses_carriers
"""

SNAPSHOT_SHIPMENTS = "SELECT " + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}"
    for c in ("id", "customer_id", "order_id", "warehouse_id", "integration_id", "tracking_number", "carrier_code",
              "carrier_service_code", "estimated_ship_date", "weight", "status", "modified_datetime", "is_deleted",
              "label_created_dttm", "label_printed_dttm", "shipped_dttm", "out_for_delivery_dttm", "delivered_dttm",
              "exception_dttm", "canceled_dttm")
) + " FROM shipments"

EVOLVE_REPLICA_SCHEMA = """
SELECT CAST(id AS VARCHAR) AS id, guid_id, name, CAST(NULL AS VARCHAR) AS description, folder_path_name,
       CAST(added_datetime AS VARCHAR) AS added_datetime, CAST(modified_datetime AS VARCHAR) AS modified_datetime,
       CAST(is_active AS VARCHAR) AS is_active, CAST(is_deleted AS VARCHAR) AS is_deleted, account_settings
FROM merchants
"""

_INFO = ("request_time, customer_id, shipment_id, tracking_number, carrier_code, response_status, "
         "response_ms, error_message, file_path AS input_file_name")

BACKFILL_SHIPMENT_INFO_REQUESTS = f"SELECT {_INFO} FROM shipment_info_requests"

LOAD_SHIPMENT_INFO_REQUESTS = f"""
WITH d AS (
  SELECT *, CAST(split_part(file_path, '/', 7) || '-' || split_part(file_path, '/', 8) || '-' || split_part(file_path, '/', 9) AS DATE) AS day,
         split_part(file_path, '/', 10) AS base
  FROM shipment_info_requests
), target AS (SELECT * FROM d WHERE day < DATE '2024-05-30')
SELECT {_INFO} FROM target
UNION ALL
SELECT {_INFO} FROM d WHERE day IN (DATE '2024-05-30', DATE '2024-05-31')
  AND base NOT IN (SELECT base FROM target)
"""

INGEST_RECOMMENDATION_BRONZE = """
SELECT orders_requested, orders, profile_id, use_profile, config, features, async_origin, "timestamp",
       file_path AS input_file_name, TIMESTAMP '2024-06-01 00:00:00' AS processed_time
FROM recommendation_requests
"""

COMPACT_BRONZE = """
SELECT orders_requested, orders, profile_id, use_profile, config, features, async_origin, "timestamp",
       file_path AS input_file_name,
       CAST(CAST(min(file_modified) OVER (PARTITION BY file_path) AS DATE) + 1 AS TIMESTAMP) AS processed_time
FROM recommendation_requests
"""


INGEST_FAILED_REQUESTS = """
SELECT endpoint, "requestTime", CAST("statusCode" AS VARCHAR) AS "statusCode", "errorMessage", "requestBody",
       CAST("retryCount" AS VARCHAR) AS "retryCount", "clientVersion", file_path AS input_file_name
FROM failed_requests
"""

INGEST_SYNC_LOG = """
SELECT file_path AS input_file_name, "requestParams", env, "requestTime",
       "responseDetails"."responseText"."details" AS details
FROM sync_requests
"""

_STRUCT = "CASE WHEN has_rec THEN struct_pack(" + ", ".join(f"{f} := {f}" for f in RECOMMENDATION_FIELDS) + ") END"

RECOMMENDATION_HISTORY = _SILVER + f"""
SELECT {_STRUCT} AS order_recommendation, profile_id, use_profile, config, features, async_origin,
       ts AS "timestamp", input_file_name, request_id, customer_id, request_type,
       TIMESTAMP '2024-06-01 00:00:00' AS processed_time
FROM silver
"""

CANDIDATES_PER_ORDER = _SILVER + """
, d AS (SELECT DISTINCT * FROM silver WHERE has_rec AND order_id IS NOT NULL),
p AS (SELECT customer_id, request_id, order_id, count(*) AS candidates FROM d GROUP BY ALL)
SELECT customer_id, candidates, count(*) AS pairs FROM p GROUP BY ALL
"""

QUARANTINE_BAD_REQUESTS = f"""
WITH r AS (
  SELECT file_path, orders, "timestamp",
    CASE WHEN orders IS NULL THEN NULL WHEN NOT json_valid(orders) THEN 'invalid'
         ELSE json_type(orders::JSON) END AS kind
  FROM recommendation_requests
), c AS (
  SELECT file_path, unnest([
    CASE WHEN orders IS NULL THEN 'orders_missing' END,
    CASE WHEN kind = 'invalid' OR kind NOT IN ('ARRAY', 'OBJECT') THEN 'orders_malformed' END,
    CASE WHEN kind = 'ARRAY' AND NOT coalesce(list_bool_or(list_transform(json_extract(orders::JSON, '$[*]'),
              lambda x: json_type(x) = 'OBJECT')), false) THEN 'orders_empty' END,
    CASE WHEN ({_ts('"timestamp"')}) IS NULL THEN 'bad_timestamp' END,
    CASE WHEN len(string_split(file_path, '/')) <> 13
           OR split_part(file_path, '/', 8) IS DISTINCT FROM 'RECOMMENDATION_REQUEST' THEN 'bad_path' END
  ]) AS reason
  FROM r
)
SELECT file_path AS input_file_name, reason FROM c WHERE reason IS NOT NULL
"""

_LATEST = _SILVER + """
, latest AS (
  SELECT order_id, carrier_code, carrier_service_code, carrier_time_in_transit
  FROM silver
  WHERE recommendation_rank = '1' AND order_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ts DESC, request_id DESC, input_file_name DESC,
    customer_id DESC, carrier_code DESC, carrier_service_code DESC, box_sku DESC,
    estimated_ship_date DESC, estimated_delivery_date DESC, carrier_time_in_transit DESC) = 1
), paired AS (
  SELECT s.*, l.carrier_code AS rec_carrier, l.carrier_service_code AS rec_service,
         TRY_CAST(l.carrier_time_in_transit AS DOUBLE) AS promised
  FROM shipments s JOIN latest l ON CAST(s.order_id AS VARCHAR) = l.order_id
  WHERE s.is_deleted = false AND s.order_id IS NOT NULL
)
"""

RECOMMENDATION_ADHERENCE = _LATEST + """
SELECT customer_id, count(*) AS shipments, count(*) FILTER (WHERE carrier_code = rec_carrier) AS carrier_matches,
       count(*) FILTER (WHERE carrier_service_code = rec_service) AS service_matches,
       count(*) FILTER (WHERE carrier_code = rec_carrier) / count(*) AS match_rate
FROM paired GROUP BY customer_id
"""

TRANSIT_PROMISE_GAP = _LATEST + f"""
, g AS (
  SELECT carrier_service_code, promised,
         date_diff('day', CAST({_LOCAL.format(c='shipped_dttm')} AS DATE),
                          CAST({_LOCAL.format(c='delivered_dttm')} AS DATE)) AS actual
  FROM paired
)
SELECT carrier_service_code, count(*) AS shipments, avg(promised) AS avg_promised, avg(actual) AS avg_actual,
       count(*) FILTER (WHERE actual > promised) AS late
FROM g WHERE promised IS NOT NULL AND actual IS NOT NULL GROUP BY carrier_service_code
"""

REPLICATE_SCHEMA = f"""
WITH names AS (SELECT DISTINCT name FROM source_tables WHERE schema_id = 5),
merged AS ({REPLICATE_ORDERS_INCREMENTAL})
SELECT name AS source_table,
  CASE WHEN name IN ('weather_forecasts', 'ziptable', 'tokens', 'tokens_permissions', 'users_customers', 'users_tokens')
       THEN 'skip' WHEN name = 'shop_orders' THEN 'upsert' ELSE 'snapshot' END AS action,
  CASE WHEN name IN ('weather_forecasts', 'ziptable', 'tokens', 'tokens_permissions', 'users_customers', 'users_tokens')
       THEN NULL ELSE 'lake.' || name END AS replica_table,
  CASE name WHEN 'merchants' THEN (SELECT count(*) FROM merchants)
            WHEN 'integrations' THEN (SELECT count(*) FROM integrations)
            WHEN 'warehouses_carriers' THEN (SELECT count(*) FROM warehouses_carriers)
            WHEN 'shipments' THEN (SELECT count(*) FROM shipments)
            WHEN 'shop_orders' THEN (SELECT count(*) FROM merged) END AS rows_written
FROM names
"""

ORDERS_VERSION_HISTORY = f"""
WITH s AS ({_SOURCE_TEXT} FROM shop_orders),
r AS (SELECT * FROM orders_replica),
same AS (SELECT TRY_CAST(r.id AS BIGINT) AS k FROM s JOIN r ON TRY_CAST(s.id AS BIGINT) = TRY_CAST(r.id AS BIGINT) WHERE NOT ({_DIFFERS}))
SELECT r.*, TIMESTAMP '2024-05-28' AS valid_from,
       CASE WHEN TRY_CAST(id AS BIGINT) IN (SELECT k FROM same) THEN NULL ELSE TIMESTAMP '2024-05-31' END AS valid_to
FROM r
UNION ALL
SELECT s.*, TIMESTAMP '2024-05-31', NULL FROM s WHERE TRY_CAST(id AS BIGINT) NOT IN (SELECT k FROM same)
"""

ORDER_FUNNEL_DAILY = _SILVER + """
SELECT CAST(o.added_datetime AS DATE) AS added_date, count(*) AS orders,
       count(*) FILTER (WHERE CAST(o.id AS VARCHAR) IN (SELECT order_id FROM silver WHERE order_id IS NOT NULL)) AS recommended,
       count(*) FILTER (WHERE o.id IN (SELECT order_id FROM shipments WHERE NOT is_deleted AND order_id IS NOT NULL AND label_created_dttm IS NOT NULL)) AS labelled,
       count(*) FILTER (WHERE o.id IN (SELECT order_id FROM shipments WHERE NOT is_deleted AND order_id IS NOT NULL AND shipped_dttm IS NOT NULL)) AS shipped,
       count(*) FILTER (WHERE o.id IN (SELECT order_id FROM shipments WHERE NOT is_deleted AND order_id IS NOT NULL AND delivered_dttm IS NOT NULL)) AS delivered
FROM shop_orders o WHERE NOT o.is_deleted GROUP BY 1
"""

SHIPPED_CANDIDATE_RANK = _SILVER + f"""
, labelled AS (
  SELECT id, CAST(order_id AS VARCHAR) AS order_id, carrier_code, carrier_service_code, {_INSTANT.format(c='label_created_dttm')} AS at
  FROM shipments WHERE NOT is_deleted AND order_id IS NOT NULL AND label_created_dttm IS NOT NULL
), last AS (
  SELECT l.id, s.request_id, s.ts FROM labelled l JOIN silver s ON s.order_id = l.order_id AND s.ts <= l.at
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY s.ts DESC, s.request_id DESC) = 1
)
SELECT l.id, last.request_id, last.ts AS request_time,
       (SELECT min(TRY_CAST(s.recommendation_rank AS INT)) FROM silver s
        WHERE s.order_id = l.order_id AND s.request_id = last.request_id AND s.ts = last.ts
          AND s.carrier_code = l.carrier_code AND s.carrier_service_code = l.carrier_service_code) AS chosen_rank
FROM labelled l LEFT JOIN last USING (id)
"""

FAILED_RECOMMENDATIONS_TO_REPLAY = _SILVER + f"""
, bodies AS (
  SELECT file_path, {_ts('"requestTime"')} AS failed_at, requestBody::JSON AS body
  FROM failed_requests WHERE endpoint = 'recommendation' AND json_valid(requestBody)
), failures AS (
  SELECT file_path, failed_at, TRY_CAST(body->>'customer_id' AS BIGINT) AS customer_id, u.e->>'$' AS order_id
  FROM bodies, unnest(json_extract(body, '$.orders[*]')) AS u(e)
  WHERE failed_at IS NOT NULL AND json_type(u.e) <> 'NULL'
)
SELECT f.order_id, arg_max(customer_id, (failed_at, coalesce(customer_id, -1))) AS customer_id, count(DISTINCT file_path) AS failures,
       min(failed_at) AS first_failed, max(failed_at) AS last_failed
FROM failures f GROUP BY f.order_id
HAVING max(failed_at) >= coalesce((SELECT max(ts) FROM silver s WHERE s.order_id = f.order_id), TIMESTAMP '0001-01-01')
"""

_ZIP_COLUMNS = ("id", "carrier_code", "carrier_service_code", "origin_postal_code", "destination_postal_code", "zone", "transit_days", "surcharge", "saturday_delivery", "modified_datetime")

REPLICATE_CARRIER_ZIPTABLE = f"""
WITH changed AS (
  SELECT {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _ZIP_COLUMNS)}
  FROM carrier_ziptable WHERE modified_datetime >= TIMESTAMP '2024-05-30 00:00:00'
)
SELECT {", ".join(_ZIP_COLUMNS)} FROM carrier_ziptable_replica r
WHERE TRY_CAST(id AS BIGINT) IS NULL OR TRY_CAST(id AS BIGINT) NOT IN (SELECT CAST(id AS BIGINT) FROM changed)
UNION ALL
SELECT * FROM changed
"""

_CHOSEN = "recommendation_rank = '1' AND order_id IS NOT NULL AND ts IS NOT NULL"

PRODUCT_DEMAND_DAILY = _SILVER + f"""
, latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM silver WHERE {_CHOSEN})
  QUALIFY rank() OVER (PARTITION BY order_id ORDER BY ts DESC, request_id DESC, input_file_name DESC) = 1
), entries AS (
  SELECT warehouse_code, TRY_CAST(estimated_ship_date AS DATE) AS ship_date, order_id, u.p->>'sku' AS sku, TRY_CAST(u.p->>'qty' AS BIGINT) AS qty
  FROM latest, unnest(json_extract(CASE WHEN json_valid(products) THEN products::JSON END, '$[*]')) AS u(p)
)
SELECT warehouse_code, ship_date, sku, count(DISTINCT order_id) AS orders, sum(coalesce(qty, 0)) AS units
FROM entries WHERE warehouse_code IS NOT NULL AND ship_date IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
"""

_MILESTONES = ("label_created", "label_printed", "shipped", "out_for_delivery", "delivered", "exception", "canceled")

ORDER_EVENT_TIMELINE = _SILVER + f"""
, events AS (
  SELECT CAST(id AS VARCHAR) AS order_id, 'added' AS event, added_datetime AS event_time, CAST(id AS VARCHAR) AS ref FROM shop_orders
  UNION SELECT order_id, 'recommended', ts, request_id FROM silver
  UNION SELECT u.e->>'$', 'recommendation_failed', {_ts('"requestTime"')}, split_part(file_path, '/', -1)
  FROM failed_requests, unnest(json_extract(CASE WHEN json_valid(requestBody) THEN requestBody::JSON END, '$.orders[*]')) AS u(e)
  WHERE endpoint = 'recommendation'
  {" ".join(f"UNION SELECT CAST(order_id AS VARCHAR), '{m}', {_INSTANT.format(c=m + '_dttm')}, CAST(id AS VARCHAR) FROM shipments WHERE NOT is_deleted" for m in _MILESTONES)}
)
SELECT order_id, row_number() OVER w AS seq, event, event_time, ref,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3600000000.0 AS hours_since_previous
FROM events WHERE order_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event, ref)
"""

SYNC_COVERAGE_GAPS = f"""
WITH calls AS (
  SELECT lower(trim(env)) AS env, requestParams.storeId AS store_id, file_path, coalesce(responseDetails.statusCode = 200, false) AS ok,
         {_ts('requestParams.since')} AS since, {_ts('"requestTime"')} AS until
  FROM sync_requests WHERE requestParams.storeId IS NOT NULL
), valid AS (SELECT * FROM calls WHERE since <= until),
starts AS (
  SELECT env, store_id, min(since) AS gap_start, max(until) AS last FROM valid GROUP BY ALL
  UNION SELECT v.env, v.store_id, v.until, max(o.until) FROM valid v JOIN valid o ON o.store_id = v.store_id AND o.env IS NOT DISTINCT FROM v.env
  WHERE v.ok GROUP BY ALL
), gaps AS (
  SELECT env, store_id, gap_start,
         coalesce((SELECT min(v.since) FROM valid v WHERE v.ok AND v.store_id = s.store_id AND v.env IS NOT DISTINCT FROM s.env AND v.since > s.gap_start), last) AS gap_end
  FROM starts s
  WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.ok AND v.store_id = s.store_id AND v.env IS NOT DISTINCT FROM s.env
                    AND v.since <= s.gap_start AND v.until > s.gap_start)
)
SELECT env, store_id, gap_start, gap_end,
       (SELECT count(DISTINCT file_path) FROM valid v WHERE NOT v.ok AND v.store_id = g.store_id AND v.env IS NOT DISTINCT FROM g.env
        AND v.since < v.until AND v.since < g.gap_end AND v.until > g.gap_start) AS failed_calls
FROM gaps g WHERE gap_start < gap_end
"""

FAILURE_BURSTS = f"""
WITH failures AS (
  SELECT endpoint, {_ts('"requestTime"')} AS failed_at, statusCode,
         TRY_CAST(CASE WHEN json_valid(requestBody) THEN requestBody::JSON->>'customer_id' END AS BIGINT) AS customer_id
  FROM failed_requests
), marked AS (
  SELECT *, coalesce(failed_at - lag(failed_at) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM failures WHERE failed_at IS NOT NULL
  WINDOW w AS (PARTITION BY endpoint, customer_id ORDER BY failed_at)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY endpoint, customer_id ORDER BY failed_at) AS burst FROM marked
)
SELECT endpoint, customer_id, min(failed_at) AS started_at, max(failed_at) AS ended_at, count(*) AS failures, count(*) FILTER (WHERE statusCode >= 500) AS server_errors
FROM numbered GROUP BY endpoint, customer_id, burst
"""
