"""Reading a relational source over JDBC, with embedded Derby as the database."""

from pyspark.sql import functions as F

from lakesync.plans.replication import PLATFORM_SPECS, replicate_incremental, replicate_schema, snapshot_table
from lakesync.sources.jdbc import Connection, jdbc_scan, source_reader
from lakesync.sources.lake import read_table

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def derby(scratch):
    return Connection(url=f"jdbc:derby:{scratch}/db;create=true", driver=DRIVER)


def load(spark, conn, df, table):
    df = df.toDF(*[c.upper() for c in df.columns])
    df.write.format("jdbc").options(**conn.options()).option("dbtable", table).mode("overwrite").save()


def test_split_read_matches_source(spark, scratch, data_root):
    conn = derby(scratch)
    merchants = read_table(spark, f"{data_root}/sf0.001", "merchants").select(
        "id", "guid_id", "name", "description", "is_active"
    )
    load(spark, conn, merchants, "APP.MERCHANTS")
    read = jdbc_scan(spark, conn, "APP.MERCHANTS", split_col="ID", num_partitions=4)
    assert read.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in read.collect()) == sorted(tuple(r) for r in merchants.collect())
    assert read.columns == [c.upper() for c in merchants.columns]
    filtered = read.where(F.col("ID") > 1200)
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNotNull(ID), *GreaterThan(ID,1200)]" in plan
    assert filtered.count() == merchants.where(F.col("id") > 1200).count()
    query = jdbc_scan(spark, conn, "SELECT ID, NAME FROM APP.MERCHANTS WHERE ID > 1200", split_col="ID", num_partitions=3)
    assert query.columns == ["ID", "NAME"]
    assert sorted(r.ID for r in query.collect()) == sorted(r.id for r in merchants.where(F.col("id") > 1200).collect())


def test_snapshot_and_upsert_from_database(spark, scratch, data_root):
    conn = derby(scratch)
    root = f"{data_root}/sf0.001"
    orders = read_table(spark, root, "shop_orders")
    load(spark, conn, orders, "APP.SHOP_ORDERS")
    load(spark, conn, read_table(spark, root, "integrations"), "APP.INTEGRATIONS")
    read = source_reader(spark, conn, schema="APP", split_col="ID")
    integrations = read("INTEGRATIONS").toDF(*[c.lower() for c in read("INTEGRATIONS").columns])
    snapshot_table(spark, integrations, PLATFORM_SPECS["integrations"], "jdbc_lake.integrations", scratch)
    assert spark.table("jdbc_lake.integrations").where(F.col("required_fields").isNull()).count() == 0
    source = read("SHOP_ORDERS")
    source = source.toDF(*[c.lower() for c in source.columns])
    first = replicate_incremental(spark, source, "jdbc_lake.orders", scratch, "2024-05-31", 1)
    again = replicate_incremental(spark, source, "jdbc_lake.orders", scratch, "2024-05-31", 1)
    expected = orders.where(F.col("modified_datetime") >= F.lit("2024-05-30").cast("timestamp")).count()
    assert first.changed == again.changed == expected
    assert spark.table("jdbc_lake.orders").count() == expected
    changed = orders.where(F.col("modified_datetime") >= F.lit("2024-05-30").cast("timestamp"))
    assert first.max_id == again.max_id == changed.agg(F.max("id")).first()[0]


def test_tables_without_a_numeric_id_are_replicated(spark, scratch):
    conn = derby(scratch)
    # Made-up tables: ids as text in both cases and with other first characters, and no id at all.
    keys = ["0a", "9", "Az", "zz", "~x", "", "b", None]
    load(spark, conn, spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "id string, n int"), "APP.TOKENS_LOG")
    load(spark, conn, spark.createDataFrame([("de", 1), ("fr", 2)], "code string, n int"), "APP.COUNTRIES")
    load(spark, conn, spark.range(1, 30).withColumn("n", F.lit(1)), "APP.PLAIN")
    read = source_reader(spark, conn, schema="APP")
    assert read("TOKENS_LOG").rdd.getNumPartitions() == 9
    assert read("COUNTRIES").rdd.getNumPartitions() == 1
    assert read("PLAIN").rdd.getNumPartitions() == 8
    names = spark.createDataFrame([(n, 5) for n in ("TOKENS_LOG", "COUNTRIES", "PLAIN")], "name string, schema_id int")
    run = replicate_schema(spark, names, read, "jdbc_all", scratch, "2024-05-31", specs={}, skip=())
    assert {r.source_table: r.rows_written for r in run.report.collect()} == {"TOKENS_LOG": 8, "COUNTRIES": 2, "PLAIN": 29}
    assert sorted(r.N for r in spark.table("jdbc_all.TOKENS_LOG").collect()) == sorted(str(i) for i in range(8))
