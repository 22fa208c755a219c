"""As-of joins, version histories and order journeys on small rows."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakesync.operators.asof import latest_before
from lakesync.plans import journeys
from lakesync.plans.versions import first_versions, next_versions

TIMES = st.integers(0, 30)
KEYS = st.sampled_from(["a", "b", None])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(KEYS, st.one_of(TIMES, st.none())), max_size=12), st.lists(st.tuples(KEYS, TIMES, st.integers(0, 5)), max_size=12))
def test_latest_before_equals_a_search(spark, asked, known):
    left = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(asked)], "n int, k string, s long").withColumn("at", F.timestamp_seconds("s"))
    right = spark.createDataFrame(known, "k string, s long, v int").withColumn("at", F.timestamp_seconds("s"))
    got = {r.n: r.v for r in latest_before(left, right, "k", "at", "v", slice_seconds=7).collect()}
    want = {}
    for i, (k, t) in enumerate(asked):
        earlier = [(s, v) for key, s, v in known if None not in (k, t) and key == k and s <= t]
        want[i] = max(earlier)[1] if earlier else None
    assert got == want


def request(name, time, *orders):
    # A made-up landed recommendation request.
    return f"s3a://x/{name}", time, json.dumps([dict(zip(journeys.OFFER_FIELDS, o, strict=True)) for o in orders])


def records(spark, *rows):
    return spark.createDataFrame(list(rows), "file_path string, timestamp string, orders string")


def test_shipped_candidate_is_looked_up_in_the_last_request_before_the_label(spark):
    log = records(
        spark,
        request("a", "2024-05-01T10:00:00Z", ("1", "ups", "air", 1), (1, "dhl", "sea", "2")),
        request("b", "2024-05-01T12:00:00+02:00", ("1", "dhl", "sea", "4"), ("1", "dhl", "sea", "x"), ("1", "dhl", "sea", "3")),
        request("c", "2024-05-03T00:00:00Z", ("1", "ups", "air", 9)),
        request("d", None, ("1", "ups", "air", 9)),
        ("s3a://x/e", "2024-05-01T10:00:00Z", '[{"order_id": "1"'),
    )
    schema = "id long, order_id long, carrier_code string, carrier_service_code string, label_created_dttm string, is_deleted boolean"
    shipments = spark.createDataFrame([
        (1, 1, "dhl", "sea", "2024-05-01 06:00:00.0000000 -04:00", False),
        (2, 1, "ups", "air", "2024-05-02 23:59:59.0000000 +00:00", False),
        (3, 1, "ups", "air", "2024-05-02 19:00:00.0000000 -05:00", False),
        (4, 1, "ups", "air", "2024-05-01 09:59:59.0000000 +00:00", False),
        (5, 2, "ups", "air", "2024-05-09 00:00:00.0000000 +00:00", False),
        (6, 1, "ups", "air", "2024-05-09 00:00:00.0000000 +00:00", True),
        (7, None, "ups", "air", "2024-05-09 00:00:00.0000000 +00:00", False),
    ], schema)
    got = {r.id: (r.request_id, r.chosen_rank) for r in journeys.shipped_candidate_rank(shipments, log).collect()}
    assert got == {1: ("b", 3), 2: ("b", None), 3: ("c", 9), 4: (None, None), 5: (None, None)}


def test_orders_served_later_are_not_replayed(spark):
    log = records(
        spark,
        request("a", "2024-05-01T10:00:00Z", ("same", "", "", 1), ("later", "", "", 1), ("again", "", "", 1)),
        request("b", None, ("open", "", "", 1)),
    )

    def failure(file, time, customer, *orders, endpoint="recommendation"):
        return file, endpoint, time, json.dumps({"customer_id": customer, "orders": orders})

    failed = spark.createDataFrame([
        failure("f1", "2024-05-01T10:00:00Z", 7, "same", None),
        failure("f2", "2024-05-01T09:00:00Z", 7, "later", "again", "open"),
        failure("f3", "2024-05-02 09:00:00", 8, "again"),
        failure("f4", "2024-05-02 09:00:00", 9, "again"),
        failure("f4", "2024-05-02 09:00:00", 9, "again"),
        failure("f5", "n/a", 9, "open"),
        failure("f6", "2024-05-03 09:00:00", 9, "open", endpoint="get-rates"),
        ("f7", "recommendation", "2024-05-02 09:00:00", "{"),
        ("f8", "recommendation", "2024-05-02 09:00:00", None),
    ], "file_path string, endpoint string, requestTime string, requestBody string")
    got = {r.order_id: (r.customer_id, r.failures, str(r.first_failed), str(r.last_failed)[:10]) for r in journeys.failed_recommendations_to_replay(failed, log).collect()}
    assert got == {
        "same": (7, 1, "2024-05-01 10:00:00", "2024-05-01"),
        "open": (7, 1, "2024-05-01 09:00:00", "2024-05-01"),
        "again": (9, 3, "2024-05-01 09:00:00", "2024-05-02"),
    }


def test_funnel_counts_an_order_once(spark):
    orders = spark.createDataFrame([(1, "2024-05-01 23:00:00", False), (2, "2024-05-01 01:00:00", False), (3, "2024-05-01 01:00:00", True)], "id long, added_datetime string, is_deleted boolean").withColumn("added_datetime", F.to_timestamp("added_datetime"))
    log = records(spark, request("a", None, (1, "", "", 1), ("1", "", "", 2)), request("b", "", ("1", "", "", 1), ("99", "", "", 1)), ("s3a://x/c", None, "{"))
    shipments = spark.createDataFrame(
        [(1, False, "x", "x", None), (1, False, "x", None, "x"), (2, True, "x", "x", "x"), (None, False, "x", "x", "x")],
        "order_id long, is_deleted boolean, label_created_dttm string, shipped_dttm string, delivered_dttm string",
    )
    assert [tuple(r)[1:] for r in journeys.order_funnel_daily(orders, log, shipments).collect()] == [(2, 1, 1, 1, 1)]


@pytest.fixture()
def history(spark):
    replica = spark.createDataFrame([("1", "new"), ("02", None), ("3", "gone")], "id string, status string")
    return first_versions(replica, "2024-05-28")


def versions(df):
    return sorted((r.id, r.status or "", str(r.valid_from)[:10], str(r.valid_to)[:10]) for r in df.collect())


def test_versions_close_and_open_and_a_rerun_changes_nothing(spark, history):
    source = spark.createDataFrame([(1, "paid"), (2, None), (4, "new"), (None, "x")], "id long, status string")
    after = next_versions(history, source, "2024-05-31")
    want = [
        ("02", "", "2024-05-28", "None"), ("1", "new", "2024-05-28", "2024-05-31"), ("1", "paid", "2024-05-31", "None"),
        ("3", "gone", "2024-05-28", "2024-05-31"), ("4", "new", "2024-05-31", "None"),
    ]
    assert versions(after) == want
    assert versions(next_versions(after, source, "2024-05-31")) == want
    assert versions(next_versions(after, source, "2024-06-30")) == want
    changed = spark.createDataFrame([(1, "sent"), (2, None), (4, "new")], "id long, status string")
    assert versions(next_versions(after, changed, "2024-05-31")) == sorted([(w[0], "sent", *w[2:]) if w[1] == "paid" else w for w in want])
