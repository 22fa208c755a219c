"""Replicating a schema: tables side by side, failures, retired replicas."""

import os
import threading

import pytest

from lakesync.plans.replication import TableSpec, drop_retired, replicate_schema
from lakesync.session import side_by_side
from lakesync.sinks.tables import snapshot_overwrite


def catalog(spark, *names):
    return spark.createDataFrame([(n, 5) for n in names] + [("elsewhere", 1)], "name string, schema_id int")


def rows(spark, *ids):
    return spark.createDataFrame([(i, "a") for i in ids], "id long, v string")


def test_items_run_together_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)

    def work(item):
        both.wait()
        return item * 10

    assert side_by_side(spark, work, [1, 2, 3, 4], 2) == [10, 20, 30, 40]


def test_nothing_starts_after_the_first_failure(spark):
    started = []

    def work(item):
        started.append(item)
        if item == 2:
            raise ValueError("the source went away")

    with pytest.raises(ValueError, match="went away"):
        side_by_side(spark, work, range(1, 9), 1)
    assert started == [1, 2]


def test_failing_table_stops_the_run_and_a_rerun_completes_it(spark, scratch):
    db, broken = "run_" + os.path.basename(scratch).replace("-", "_").lower(), {"b"}

    def read(name):
        if name in broken:
            raise ConnectionError(name)
        return rows(spark, 1, 2)

    def run(at_once):
        return replicate_schema(spark, catalog(spark, "a", "b", "c"), read, db, scratch, "2024-05-31", {"a": TableSpec()}, (), at_once=at_once)

    with pytest.raises(ConnectionError):
        run(1)
    assert spark.catalog.tableExists(f"{db}.a") and not spark.catalog.tableExists(f"{db}.c")
    broken.clear()
    assert [(r.source_table, r.rows_written) for r in run(3).report.collect()] == [("a", 2), ("b", 2), ("c", 2)]


def test_retired_replicas_are_dropped_once_and_their_files_reported(spark, scratch):
    db = "old_" + os.path.basename(scratch).replace("-", "_").lower()
    for name in ("keep", "tokens", "Tokens2", "elsewhere"):
        snapshot_overwrite(spark, rows(spark, 1), f"{db}.{name}", scratch)
    names = catalog(spark, "keep", "tokens", "tokens", "gone")
    dropped = drop_retired(spark, names, db, ("tokens", "gone", "elsewhere")).collect()
    assert [(r.replica_table, r.files_left) for r in dropped] == [(f"{db}.tokens", True)]
    assert spark.read.parquet(dropped[0].location).count() == 1
    assert drop_retired(spark, names, db, ("tokens", "gone", "elsewhere")).count() == 0
    assert spark.table(f"{db}.keep").count() == 1 and spark.catalog.tableExists(f"{db}.elsewhere")
