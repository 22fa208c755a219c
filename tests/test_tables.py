"""Publishing tables: snapshots, empty-source guard, schema evolution, compaction."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakesync.sinks.tables import (
    SchemaConflictError,
    append_generation,
    append_rows,
    compact_generations,
    compact_table,
    drop_table_entry,
    evolve_schema,
    snapshot_overwrite,
    table_location,
)


def name():
    return f"t_{uuid.uuid4().hex[:10]}.replica"


def parquet_files(location):
    path = location.replace("file:", "")
    return [f for f in os.listdir(path) if f.endswith(".parquet")]


def test_snapshot_replaces_and_skips_empty(spark, scratch):
    table = name()
    first = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, v string")
    assert snapshot_overwrite(spark, first, table, scratch) is not None
    assert snapshot_overwrite(spark, first.where(F.lit(False)), table, scratch) is None
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("1", "a"), ("2", "b")]
    second = spark.createDataFrame([("3", "c")], "id string, v string")
    snapshot_overwrite(spark, second, table, scratch)
    assert [tuple(r) for r in spark.table(table).collect()] == [("3", "c")]


def test_snapshot_keeps_dropped_columns_and_appends_new(spark, scratch):
    table = name()
    snapshot_overwrite(spark, spark.createDataFrame([("1", "a", "x")], "id string, v string, w string"), table, scratch)
    snapshot_overwrite(spark, spark.createDataFrame([("2", "b", "n")], "id string, v string, extra string"), table, scratch)
    out = spark.table(table)
    assert out.columns == ["id", "v", "w", "extra"]
    assert [tuple(r) for r in out.collect()] == [("2", "b", None, "n")]


def test_type_conflict_fails(spark, scratch):
    existing = spark.createDataFrame([("1",)], "id string").schema
    with pytest.raises(SchemaConflictError):
        evolve_schema(spark.createDataFrame([(1,)], "id long"), existing)


def test_failed_write_leaves_previous_table(spark, scratch):
    table = name()
    snapshot_overwrite(spark, spark.createDataFrame([("1", "1")], "id string, v string"), table, scratch)
    before = table_location(spark, table)
    failing = spark.createDataFrame([("2", "x")], "id string, v string").withColumn(
        "v", F.raise_error(F.lit("source went away")).cast("string")
    )
    with pytest.raises(Exception):
        snapshot_overwrite(spark, failing, table, scratch, skip_empty=False)
    assert table_location(spark, table) == before
    assert [tuple(r) for r in spark.table(table).collect()] == [("1", "1")]


def test_compaction_keeps_rows_and_writes_fewer_files(spark, scratch):
    table = name()
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("k")).repartition(64)
    snapshot_overwrite(spark, df, table, scratch)
    before_files = len(parquet_files(table_location(spark, table)))
    compact_table(spark, table, scratch, target_bytes=64 * 1024 * 1024)
    after = spark.table(table)
    assert len(parquet_files(table_location(spark, table))) < before_files
    assert sorted(tuple(r) for r in after.collect()) == sorted(tuple(r) for r in df.collect())


def test_append_and_drop_entry(spark, scratch):
    table = name()
    append_rows(spark, spark.createDataFrame([("1",)], "id string"), table, scratch)
    append_rows(spark, spark.createDataFrame([("2",), ("2",)], "id string"), table, scratch)
    assert sorted(r.id for r in spark.table(table).collect()) == ["1", "2", "2"]
    location = drop_table_entry(spark, table)
    assert not spark.catalog.tableExists(table)
    assert sorted(r.id for r in spark.read.parquet(location).collect()) == ["1", "2", "2"]


def test_generations_add_up_and_merge(spark, scratch):
    table = name()
    for start in (0, 100):
        append_generation(spark, spark.range(start, start + 100).repartition(9), table, scratch)
    append_generation(spark, spark.range(200, 201).withColumn("extra", F.lit("x")), table, scratch)
    before = table_location(spark, table)
    assert compact_generations(spark, table, scratch) != before
    assert sorted((r.id, r.extra) for r in spark.table(table).collect()) == [(i, "x" if i == 200 else None) for i in range(201)]
    assert spark.table(table).select("_metadata.file_path").distinct().count() == 1
