"""Exactly-once file streams: reruns, late files, schema inference and widening."""

import json
import os
import subprocess
import time


def land(root, rel, records, age_days=0):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")
    if age_days:
        t = time.time() - age_days * 86400
        os.utime(path, (t, t))


def test_dated_scan_skips_missing_day_folders(spark, scratch):
    from lakesync.sources.files import dated_json_scan

    feed = f"{scratch}/feed"
    land(feed, "2024/05/30/a.json", [{"request_time": "t", "customer_id": 1}])
    land(feed, "2024/05/29/old.json", [{"request_time": "t0", "customer_id": 0}])
    schema = "request_time string, customer_id bigint"
    read = dated_json_scan(spark, feed, schema, "2024-05-31")
    assert [r.customer_id for r in read.collect()] == [1]
    assert dated_json_scan(spark, feed, schema, "2024-06-10") is None
    assert sorted(r.customer_id for r in dated_json_scan(spark, feed, schema, "2024-06-10", backfill=True).collect()) == [0, 1]


def jobs_of(spark, work):
    """What ``work`` returns, and how many Spark jobs it ran in this thread."""
    group = f"listing-{time.time_ns()}"
    spark.sparkContext.setJobGroup(group, "count jobs")
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_many_day_files_are_listed_without_jobs(spark, scratch):
    from lakesync.sources.files import dated_json_scan

    for i in range(40):
        land(scratch, f"2024/05/{i % 3 + 1:02d}/{i}.json", [{"n": i}])
    land(scratch, "2024/05/01/0.txt", [{"n": -1}])
    read, jobs = jobs_of(spark, lambda: dated_json_scan(spark, scratch, "n int", "2024-05-31", backfill=True))
    assert jobs == 0
    assert sorted(r.n for r in read.collect()) == list(range(40))


def file_statuses(spark):
    """How many file statuses the driver's memory holds after a collection of garbage."""
    pid = spark.sparkContext._jvm.java.lang.ProcessHandle.current().pid()
    histogram = subprocess.run(["jcmd", str(pid), "GC.class_histogram"], capture_output=True, text=True, check=True).stdout
    lines = [line.split() for line in histogram.splitlines()]
    return sum(int(f[1]) for f in lines if len(f) > 3 and f[3].endswith("FileStatus") and f[3][0] != "[")
