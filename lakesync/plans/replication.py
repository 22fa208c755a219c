"""Replicating the operational database into text replicas in the lake.

Snapshot tables are rewritten whole on each run; the orders table is kept up
to date by upserting the rows changed within a lookback.  Replicas hold every
column as text, printed as a cast to string prints it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakesync.operators.changes import modified_since, numeric_key
from lakesync.operators.columns import fill_default, offset_to_local, pin_types, select_columns, stringify
from lakesync.session import cut_lineage, side_by_side
from lakesync.sinks.segments import merge_segments
from lakesync.sinks.tables import drop_table_entry, folder_bytes, move_folder, snapshot_overwrite, table_exists


@dataclass(frozen=True)
class TableSpec:
    """How one source table is replicated.

    ``columns`` is an allow-list of columns or SQL expressions (all when
    empty), ``defaults`` replaces NULLs, ``pinned`` forces types after the
    text conversion and ``local_time`` lists offset date-time columns to
    store as local wall-clock time (off unless asked for).  ``upsert_key``
    makes the table incremental: changed rows are merged by that key.
    """

    columns: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    pinned: dict = field(default_factory=dict)
    local_time: tuple[str, ...] = ()
    upsert_key: str | None = None
    modified_col: str = "modified_datetime"


# The platform's replication rules.
MERCHANT_COLUMNS = (
    "id", "guid_id", "name", "description", "folder_path_name",
    "added_datetime", "modified_datetime", "is_active", "is_deleted",
)
INTEGRATION_COLUMNS = ("id", "name", "required_fields", "added_datetime", "modified_datetime")
PLATFORM_SPECS = {
    "merchants": TableSpec(columns=MERCHANT_COLUMNS),
    "integrations": TableSpec(columns=INTEGRATION_COLUMNS, defaults={"required_fields": ""}),
    "warehouses_carriers": TableSpec(pinned={"customers_integrations_id": "string"}),
    "shipments": TableSpec(),
    "shop_orders": TableSpec(upsert_key="id"),
}
# Tables of the source schema that are never replicated.
PLATFORM_SKIP = (
    "weather_forecasts",
    "ziptable",
    "tokens",
    "tokens_permissions",
    "users_customers",
    "users_tokens",
)
PLATFORM_SCHEMA_ID = 5


def text_snapshot(source: DataFrame, spec: TableSpec) -> DataFrame:
    """The replica rows of a snapshot table: its column rules, then all text."""
    df = select_columns(source, list(spec.columns))
    if spec.defaults:
        df = fill_default(df, spec.defaults)
    if spec.local_time:
        df = offset_to_local(df, spec.local_time)
    df = stringify(df)
    if spec.pinned:
        df = pin_types(df, spec.pinned)
    return df


def snapshot_table(
    spark: SparkSession, source: DataFrame, spec: TableSpec, replica: str, root: str, skip_empty: bool = True
) -> str | None:
    """Rewrite a replica from its source; an empty source keeps the old replica."""
    return snapshot_overwrite(spark, text_snapshot(source, spec), replica, root, skip_empty=skip_empty)


def changed_rows(source: DataFrame, as_of: str, days_back: int, modified_col: str = "modified_datetime") -> DataFrame:
    """Typed source rows modified since midnight ``days_back`` days before ``as_of``."""
    return modified_since(source, modified_col, as_of, days_back)


@dataclass(frozen=True)
class MergeReport:
    """Outcome of an incremental run: the number of changed source rows merged
    and the replica's numeric high-water mark."""

    changed: int
    max_id: int | None


def replicate_incremental(
    spark: SparkSession,
    source: DataFrame,
    replica: str,
    root: str,
    as_of: str,
    days_back: int = 1,
    key: str = "id",
    modified_col: str = "modified_datetime",
) -> MergeReport:
    """Upsert recently changed source rows into a text replica, once per run.

    The filter runs on the typed source, so it reaches the scan (or the
    database).  The change set is checkpointed once to the shared folder: it
    is used for the key check, the merge and the report, and the source may
    change between reads.  Duplicate source keys fail the run before any
    write.  A missing replica is created from the change set.  Only the
    segments of the replica that hold changed keys are rewritten.  A rerun
    rewrites the same rows.
    """
    changes = cut_lineage(stringify(changed_rows(source, as_of, days_back, modified_col)))
    return MergeReport(changes.count(), merge_segments(spark, changes, replica, root, key))


def upsert_all(spark: SparkSession, source: DataFrame, replica: str, root: str, key: str = "id") -> int | None:
    """Merge every source row into the replica (first load or repair); returns its largest key.

    The source is read once, as a live database can change between reads.
    """
    return merge_segments(spark, cut_lineage(stringify(source)), replica, root, key)


REPORT_SCHEMA = StructType(
    [
        StructField("source_table", StringType()),
        StructField("action", StringType()),
        StructField("replica_table", StringType()),
        StructField("rows_written", LongType()),
    ]
)


@dataclass
class SchemaRun:
    """What a run did with each table, and where the replicas that it dropped still lie."""

    report: DataFrame
    dropped: DataFrame


def discover_tables(catalog: DataFrame, schema_id: int) -> list[str]:
    """Distinct table names of one schema in the source catalog (metadata only)."""
    rows = catalog.where(F.col("schema_id") == schema_id).select("name").distinct().collect()
    return sorted(r["name"] for r in rows)


DROPPED_SCHEMA = "replica_table string, location string, files_left boolean"


def drop_retired(
    spark: SparkSession, catalog: DataFrame, target_db: str, retired=PLATFORM_SKIP, schema_id: int = PLATFORM_SCHEMA_ID
) -> DataFrame:
    """Drop the replicas of retired source tables from the catalog and report where their files lie.

    Only names that the source schema has are looked at.  The files stay, so
    that whoever removes the data can check the report first.  A replica
    that isn't there gives no row, so a second run returns none.
    """
    rows = []
    for name in discover_tables(catalog, schema_id):
        replica = f"{target_db}.{name}"
        if name in retired and table_exists(spark, replica):
            location = drop_table_entry(spark, replica)
            rows.append((replica, location, folder_bytes(spark, location) > 0))
    return spark.createDataFrame(rows, DROPPED_SCHEMA)


#: Source tables that are replicated at the same time.
TABLES_AT_ONCE = 4


def replicate_schema(
    spark: SparkSession,
    catalog: DataFrame,
    read_source: Callable[[str], DataFrame],
    target_db: str,
    root: str,
    as_of: str,
    specs: dict | None = None,
    skip=PLATFORM_SKIP,
    schema_id: int = PLATFORM_SCHEMA_ID,
    days_back: int = 1,
    at_once: int = TABLES_AT_ONCE,
) -> SchemaRun:
    """Replicate every table of a source schema into ``target_db``.

    Discovers the schema's tables, drops the replicas of deny-listed names
    from the catalog (their files stay; their locations are reported),
    snapshots each other table with its column rules and upserts the
    incremental ones.  Up to ``at_once`` tables run side by side, so small
    ones fill the cores that a large one leaves idle.  After the first
    failure no further table starts and the run fails with that error; every
    step writes whole versions, so a rerun completes the work.  Only table
    names and row counts reach the driver.
    """
    specs = PLATFORM_SPECS if specs is None else specs
    dropped = drop_retired(spark, catalog, target_db, skip, schema_id)

    def replicate(name: str) -> tuple:
        if name in skip:
            return name, "skip", None, None
        replica, spec, source = f"{target_db}.{name}", specs.get(name, TableSpec()), read_source(name)
        if spec.upsert_key:
            replicate_incremental(spark, source, replica, root, as_of, days_back, spec.upsert_key, spec.modified_col)
        else:
            snapshot_table(spark, source, spec, replica, root)
        rows = spark.table(replica).count() if table_exists(spark, replica) else 0
        return name, "upsert" if spec.upsert_key else "snapshot", replica, rows

    rows = side_by_side(spark, replicate, discover_tables(catalog, schema_id), at_once)
    return SchemaRun(spark.createDataFrame(rows, REPORT_SCHEMA), dropped)


def _differs(others) -> Column:
    """Any source text column differs from its replica column (NULLs equal)."""
    differs = F.lit(False)
    for c in others:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
    return differs


def replica_reconciliation(source: DataFrame, replica: DataFrame, as_of: str, days_back: int = 1, key: str = "id") -> DataFrame:
    """Classify every id as missing (source only), orphan (replica only),
    stale (a column differs once the source is text) or same.

    One full outer join by integer id; both sides shuffle on the key.
    """
    s = source.select(
        F.col(key).cast("bigint").alias("s_key"),
        (F.col("modified_datetime") >= F.date_sub(F.to_date(F.lit(as_of)), days_back).cast("timestamp")).alias("recent"),
        *[F.col(c).cast("string").alias(f"s_{c}") for c in source.columns if c != key],
    )
    others = [c for c in source.columns if c != key]
    r = replica.select(numeric_key(replica, key).alias("r_key"), *[F.col(c).alias(f"r_{c}") for c in others])
    joined = s.join(r, F.col("s_key") == F.col("r_key"), "full_outer")
    differs = _differs(others)
    state = (
        F.when(F.col("r_key").isNull(), F.lit("missing"))
        .when(F.col("s_key").isNull(), F.lit("orphan"))
        .when(differs, F.lit("stale"))
        .otherwise(F.lit("same"))
    )
    in_lookback = F.when(F.col("s_key").isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce("recent", F.lit(False)))
    return joined.select(F.coalesce("s_key", "r_key").alias("id"), state.alias("state"), in_lookback.alias("in_lookback"))


def order_change_summary(source: DataFrame, replica: DataFrame, key: str = "id") -> DataFrame:
    """Changed orders since the replica's refresh, by old and new status."""
    others = [c for c in source.columns if c != key]
    s = source.select(
        F.col(key).cast("bigint").alias("s_key"),
        F.col("is_deleted").alias("deleted_now"),
        *[F.col(c).cast("string").alias(f"s_{c}") for c in others],
    )
    r = replica.select(numeric_key(replica, key).alias("r_key"), *[F.col(c).alias(f"r_{c}") for c in others])
    joined = s.join(r, F.col("s_key") == F.col("r_key"), "inner")
    differs = _differs(others)
    return (
        joined.where(differs)
        .groupBy(F.col("r_status").alias("old_status"), F.col("s_status").alias("new_status"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("deleted_now") == F.lit(True)).alias("deleted"))
    )


#: Bits of a monotonically increasing id that count rows within a partition.
PLACE_BITS = 33


def _committed_pages(spark: SparkSession, out_dir: str) -> list[int]:
    """Page numbers already published under ``out_dir``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("page="))


def extract_pages(
    spark: SparkSession,
    candidates: DataFrame,
    out_dir: str,
    key: str = "id",
    size: int = 10000,
    after: int = 0,
) -> DataFrame:
    """Cut ``candidates`` into pages of ``size`` rows by ascending key above ``after``.

    Page k is ``<out_dir>/page=<k>``.  All pages are made together, in a fixed
    number of jobs: the rows are sorted in key ranges once, the sizes of the
    ranges give each row its rank, and the rank its page.  Finished pages are
    then renamed into place in order, so a page exists whole or not at all, and
    a stopped run called again goes on above the largest key published.
    Returns the pages with a ``page`` column.
    """
    page_no, cursor = 1, after
    if committed := _committed_pages(spark, out_dir):
        last = spark.read.parquet(f"{out_dir}/page={committed[-1]}").agg(F.count(F.lit(1)).alias("n"), F.max("_page_key").alias("top")).first()
        if last["n"] < size:
            return _read_pages(spark, out_dir)
        page_no, cursor = committed[-1] + 1, last["top"]

    pending = f"{out_dir}/_pending-{uuid.uuid4().hex}"
    keyed = candidates.withColumn("_page_key", numeric_key(candidates, key)).where(F.col("_page_key") > F.lit(cursor))
    ordered = keyed.repartitionByRange("_page_key").sortWithinPartitions("_page_key")
    # The number's upper bits are the key range, the lower ones the place in it.
    ordered.withColumn("_place", F.monotonically_increasing_id()).write.parquet(f"{pending}/ordered")
    staged = spark.read.parquet(f"{pending}/ordered").withColumn("_range", F.shiftright("_place", PLACE_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).select("_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # One row for each key range, so never more than there are shuffle partitions.
    paged = staged.join(F.broadcast(starts), "_range").withColumn("page", (F.floor(rank / size) + page_no).cast("int"))
    paged.drop("_range", "_start", "_place").write.partitionBy("page").parquet(f"{pending}/pages")

    for page in _committed_pages(spark, f"{pending}/pages"):
        move_folder(spark, f"{pending}/pages/page={page}", f"{out_dir}/page={page}")
    if not _committed_pages(spark, out_dir):
        return candidates.limit(0).select(F.lit(0).alias("page"), *candidates.columns)
    return _read_pages(spark, out_dir)


def _read_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    pages = spark.read.option("basePath", out_dir).parquet(f"{out_dir}/page=*")
    cols = [c for c in pages.columns if c not in ("page", "_page_key")]
    return pages.select(F.col("page").cast("int").alias("page"), *cols)
