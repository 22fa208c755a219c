"""Reports on small built request logs, and approximate reports against exact answers."""

import json
import math

from pyspark.sql import functions as F

from lakesync import jobs
from lakesync.plans import recommendations, requests
from lakesync.plans.silver import bronze_from_records, recommendation_history

PATH = "s3a://landing/landing/_v2/request_logging/{c}/RECOMMENDATION_REQUEST/{t}/2024/05/{d:02d}/{r}.json"
RECORD = "file_path string, file_modified timestamp, orders_requested string, orders string, profile_id string, " \
         "use_profile string, config string, features string, async_origin string, timestamp string"


def record(spark, rows):
    data = [
        (PATH.format(c=c, t=t, d=d, r=r), f"2024-05-{d:02d} 12:00:00", None, orders, None, None, None, None, None, ts)
        for c, t, d, r, orders, ts in rows
    ]
    return spark.createDataFrame(data, RECORD.replace("file_modified timestamp", "file_modified string")).withColumn(
        "file_modified", F.col("file_modified").cast("timestamp")
    )


def rec(**fields):
    return fields


def silver_of(df):
    return recommendation_history(bronze_from_records(df, "2024-06-01 00:00:00"))


def test_silver_row_per_recommendation(spark):
    # Made-up request records for the test, covering the malformed cases.
    df = record(spark, [
        ("1001", "STANDARD", 3, "r1", json.dumps([rec(order_id="1", recommendation_rank="1"), rec(order_id="1", recommendation_rank=2)]), "2024-05-03T10:00:00Z"),
        ("1001", "STANDARD", 3, "r2", json.dumps(rec(order_id="2", recommendation_rank=1)), "n/a"),
        ("1002", "BULK", 4, "r3", "[null]", ""),
        ("1002", "BULK", 4, "r4", "[]", None),
        ("1002", "BULK", 4, "r5", '[{"order_id": "3"}', None),
        ("1002", "BULK", 4, "r6", None, None),
    ])
    silver = silver_of(df)
    rows = silver.select("request_id", "customer_id", "request_type", "order_recommendation.order_id",
                         "order_recommendation.recommendation_rank", "timestamp").collect()
    got = sorted((r[0], r[1], r[2], r[3], r[4], r[5] is not None) for r in rows)
    assert got == [
        ("r1.json", "1001", "STANDARD", "1", "1", True),
        ("r1.json", "1001", "STANDARD", "1", "2", True),
        ("r2.json", "1001", "STANDARD", "2", "1", False),
        ("r3.json", "1002", "BULK", None, None, False),
    ]
    counts = {(r.customer_id, str(r.request_date)): (r.requests, r.recommendations)
              for r in recommendations.daily_request_counts(silver).collect()}
    assert counts == {("1001", "2024-05-03"): (1, 2), ("1001", "None"): (1, 1), ("1002", "None"): (1, 1)}


def test_latest_and_flips(spark):
    r = [
        ("1001", "S", 3, "a", json.dumps([rec(order_id="9", recommendation_rank="1", carrier_service_code="X")]), "2024-05-03T10:00:00Z"),
        ("1001", "S", 4, "b", json.dumps([rec(order_id="9", recommendation_rank="1", carrier_service_code="Y")]), "2024-05-04T10:00:00Z"),
        ("1001", "S", 5, "c", json.dumps([rec(order_id="9", recommendation_rank="2", carrier_service_code="Z")]), "2024-05-05T10:00:00Z"),
    ]
    silver = silver_of(record(spark, r))
    latest = recommendations.latest_recommendation_per_order(silver).collect()
    assert [(x.order_id, x.request_id, x.carrier_service_code) for x in latest] == [("9", "b.json", "Y")]
    flips = recommendations.recommendation_flips(silver).collect()
    assert [(x.order_id, x.requests, x.services, x.changed) for x in flips] == [("9", 2, 2, True)]


def test_first_delivery_keeps_earliest(spark):
    rows = [
        ("s3a://h/landing/_v2/request_logging/7/RECOMMENDATION_REQUEST/T/2024/05/02/q.json", "2024-05-02 00:00:00", "[]", "t"),
        ("s3a://h/landing/_v2/request_logging/7/RECOMMENDATION_REQUEST/T/2024/05/01/q.json", "2024-05-01 00:00:00", "[1]", "t"),
        ("s3a://h/landing/_v2/request_logging/7/RECOMMENDATION_REQUEST/T/2024/05/01/q.json", "2024-05-01 00:00:00", "[1]", "t"),
    ]
    df = spark.createDataFrame(rows, "file_path string, file_modified string, orders string, timestamp string").withColumn(
        "file_modified", F.col("file_modified").cast("timestamp"))
    out = requests.first_deliveries(df).collect()
    assert [(o.request_id, o.orders, o.deliveries, o.records) for o in out] == [("q.json", "[1]", 2, 3)]


def test_approx_distinct_within_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    est = {r.customer_id: r.distinct_orders for r in jobs.approx_distinct_orders_per_customer(spark, root).collect()}
    silver = jobs.silver(spark, root, ["order_id"])
    exact = {r.customer_id: r.n for r in silver.where(F.col("order_recommendation.order_id").isNotNull())
             .groupBy("customer_id").agg(F.count_distinct("order_recommendation.order_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert abs(est[k] - n) <= 1
        else:
            assert abs(est[k] - n) <= 0.1 * n


def _within_rank(values, got, q):
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = math.floor(target - 0.01 * n) - 1
    hi = math.ceil(target + 0.01 * n) + 1
    window = values[max(lo, 0): min(hi, n) + 1]
    return got in window


def test_quantiles_within_rank_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = {r.customer_id: r for r in jobs.order_weight_quantiles(spark, root).collect()}
    silver = jobs.silver(spark, root, ["recommendation_rank", "order_weight"])
    weights = (recommendations.rank_one(silver)
               .select("customer_id", F.col("order_recommendation.order_weight").try_cast("double").alias("w"))
               .where(F.col("w").isNotNull()).groupBy("customer_id").agg(F.collect_list("w").alias("ws")).collect())
    assert len(weights) == len(out)
    for row in weights:
        got = out[row.customer_id]
        assert got.n == len(row.ws)
        assert _within_rank(row.ws, got.p50, 0.5) and _within_rank(row.ws, got.p90, 0.9)


def test_latency_p95_within_rank_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = jobs.shipment_info_latency(spark, root).collect()
    calls = jobs.read_table(spark, root, "shipment_info_requests")
    exact = {(r.carrier_code, str(r.d)): r for r in calls.groupBy(
        "carrier_code", F.to_date(F.col("request_time").try_cast("timestamp")).alias("d")
    ).agg(F.count(F.lit(1)).alias("calls"), F.collect_list("response_ms").alias("ms")).collect()}
    for r in out:
        e = exact[(r.carrier_code, str(r.request_date))]
        assert r.calls == e.calls
        if e.ms:
            assert _within_rank([float(x) for x in e.ms], r.p95_ms, 0.95)
