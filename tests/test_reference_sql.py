"""Each job with reference SQL returns the same rows as the SQL run by DuckDB."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from lakesync import jobs
from lakesync.plans import reference_sql

TABLES = (
    "source_tables", "merchants", "integrations", "warehouses_carriers", "shop_orders", "orders_replica",
    "shipments", "recommendation_requests", "shipment_info_requests", "sync_requests", "failed_requests",
    "carrier_ziptable", "carrier_ziptable_replica",
)
CHECKED = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and hasattr(reference_sql, name.upper())
)


def normalise(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return normalise(value.asDict(recursive=True))
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, Decimal)):
        value = float(value)
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def folders(data_root):
    return [d for d in ("sf0.01", "odd") if os.path.isdir(f"{data_root}/{d}")]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for d in folders(data_root):
        con = duckdb.connect()
        con.sql("SET TimeZone='UTC'")
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{d}/{t}.parquet')")
        cons[d] = con
    return cons


def test_every_checked_job_is_listed():
    assert len(CHECKED) >= 40


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, data_root, duck, name):
    for folder, con in duck.items():
        df = getattr(jobs, name)(spark, f"{data_root}/{folder}")
        got = Counter(tuple(normalise(v) for v in row) for row in df.collect())
        rel = con.sql(getattr(reference_sql, name.upper()))
        want = Counter(tuple(normalise(v) for v in row) for row in rel.fetchall())
        assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
        assert got == want, f"{name} on {folder}: only job {list((got - want).items())[:2]}, only sql {list((want - got).items())[:2]}"
