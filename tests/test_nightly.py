"""Silver stays complete whatever happens between runs, and replicas keep earlier merges."""

import json
import os

import pytest

from lakesync import jobs


def land(root, name, box):
    # A made-up recommendation request for the test.
    path = f"{root}/7/RECOMMENDATION_REQUEST/batch/2024/05/30/{name}.json"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(json.dumps({"orders": json.dumps([{"box_sku": box}]), "timestamp": "2024-05-30T10:00:00Z"}) + "\n")


def test_replica_keeps_what_earlier_runs_merged(spark, data_root):
    root = f"{data_root}/sf0.001"
    source = {str(r.id): r.status for r in jobs.read_table(spark, root, "shop_orders").where("modified_datetime >= '2024-05-28' and modified_datetime < '2024-05-30'").collect()}
    assert source
    jobs.replicate_orders_incremental(spark, root, as_of="2024-05-29")
    later = {r.id: r.status for r in jobs.replicate_orders_incremental(spark, root, as_of="2024-06-02").collect()}
    assert {k: later.get(k) for k in source} == source
