"""Stretches of time: joined spans, numbering, coverage gaps and bursts of failures."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakesync.operators.spans import joined_spans, numbered_by_time
from lakesync.plans.feeds import sync_coverage_gaps
from lakesync.streaming import bursts

KEYS = st.sampled_from(["a", "b", None])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(KEYS, st.integers(0, 60), st.integers(0, 12)), max_size=14), st.integers(0, 3))
def test_joined_spans_equal_a_sweep(spark, spans, reach):
    rows = spark.createDataFrame([(k, s, s + n) for k, s, n in spans], "k string, s long, e long")
    rows = rows.select("k", F.timestamp_seconds("s").alias("s"), F.timestamp_seconds("e").alias("e"), F.lit(1).alias("n"))
    got = joined_spans(rows, ["k"], "s", "e", ["n"], reach * 1_000_000, slice_seconds=7)
    want = []
    for key, start, length in sorted(spans, key=lambda x: (str(x[0]), x[1:])):
        if want and want[-1][0] == key and start <= want[-1][2] + reach:
            want[-1] = (key, want[-1][1], max(want[-1][2], start + length), want[-1][3] + 1)
        else:
            want.append((key, start, start + length, 1))
    found = got.select("k", F.unix_seconds("s"), F.unix_seconds("e"), "n").collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_numbers_go_on_across_slices(spark):
    rows = spark.createDataFrame([("a", t, x) for t, x in [(1, "q"), (1, "p"), (8, "r"), (30, "s")]] + [("b", 9, "z")], "k string, s long, x string")
    got = numbered_by_time(rows.withColumn("t", F.timestamp_seconds("s")), "k", "t", ["x"], slice_seconds=7)
    found = {r.x: (r.seq, r.before) for r in got.select("x", "seq", F.unix_seconds("previous").alias("before")).collect()}
    assert found == {"p": (1, None), "q": (2, 1), "r": (3, 1), "s": (4, 8), "z": (1, None)}


SYNC = "file_path string, env string, requestTime string, requestParams struct<storeId: string, since: string>, responseDetails struct<statusCode: bigint>"


def call(name, env, since, until, status, store="s1"):
    # A made-up store-sync call on one day.
    clock = lambda hour: None if hour is None else f"2024-05-01T{hour:02}:00:00Z"
    return name, env, clock(until), (store, clock(since)), (status,)


def test_coverage_gaps_and_the_failed_calls_in_them(spark):
    calls = [
        call("a", "prod", 1, 3, 200), call("b", " PROD", 3, 5, 200), call("c", "prod", 8, 9, 200), call("c", "prod", 8, 9, 200),
        call("d", "prod", 12, 13, 200),
        call("e", "prod", 4, 15, 500), call("e", "prod", 6, 7, 500), call("f", "prod", 5, 8, None), call("g", "prod", 3, 5, 500), call("h", "prod", 6, 6, 500),
        call("i", None, 1, 2, 500), call("j", None, 2, 2, 200),
        call("k", "prod", 9, 2, 500), call("l", "prod", None, 20, 200), call("m", "prod", 0, 23, 200, store=None),
    ]
    found = sync_coverage_gaps(spark.createDataFrame(calls, SYNC)).select("env", "store_id", F.hour("gap_start"), F.hour("gap_end"), "failed_calls")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("prod", "s1", 5, 8, 2), ("prod", "s1", 9, 12, 1), ("prod", "s1", 13, 15, 1), (None, "s1", 1, 2, 1)], key=str
    )
    assert sync_coverage_gaps(spark.createDataFrame([], SYNC)).count() == 0


def failure(minute, customer=1, status=500, endpoint="rates"):
    # A made-up failed call.
    at = dt.datetime(2024, 5, 1, 23) + dt.timedelta(minutes=minute)
    return endpoint, at.isoformat() + "Z", status, json.dumps({"customer_id": customer})


def test_late_failures_join_bursts_and_a_rerun_adds_nothing(spark, tmp_path):
    def land(name, *rows):
        spark.createDataFrame(list(rows), bursts.FEED).coalesce(1).write.parquet(f"{tmp_path}/feed/{name}")

    def run():
        feed = spark.readStream.schema(bursts.FEED).parquet(f"{tmp_path}/feed/*")
        found = bursts.track_bursts(feed, f"{tmp_path}/out").select("endpoint", "customer_id", F.minute("started_at"), F.minute("ended_at"), "failures", "server_errors")
        return sorted(map(tuple, found.collect()), key=str)

    land("one", failure(0), failure(0), failure(59, "1", 404), failure(5, 2), ("rates", "yesterday", 500, None), (None, "2024-05-01T23:07:00Z", None, "[1]"))
    others = [("rates", 2, 5, 5, 1, 1), (None, None, 7, 7, 1, 0)]
    assert run() == sorted([("rates", 1, 0, 0, 2, 2), ("rates", 1, 59, 59, 1, 0), *others], key=str)
    land("two", failure(30))
    joined = sorted([("rates", 1, 0, 59, 4, 3), *others], key=str)
    assert run() == joined
    assert run() == joined
