"""Publishing Parquet tables in the catalog.

Parquet has no transaction log, so a table is replaced by writing its new
contents to a fresh folder and then pointing the catalog entry at it in one
``ALTER TABLE ... SET LOCATION``.  Readers see either the old or the new
files, a failed write leaves the old table in place, and a plan may read the
table it replaces.  A single writer per table is assumed.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


class SchemaConflictError(ValueError):
    """A column exists in the table and the input with different types."""


def quote_name(name: str) -> str:
    """``db.table`` with each part quoted as an identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder a catalog table reads, or None when it is not registered."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where(
        F.col("col_name") == "Location"
    ).collect()
    return rows[0]["data_type"] if rows else None


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}


def ensure_database(spark: SparkSession, name: str, root: str) -> None:
    """Create the table's database, with its folder under ``root``, if missing."""
    if "." not in name:
        return
    db = name.rsplit(".", 1)[0]
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(db)} LOCATION '{root.rstrip('/')}/{db}.db'")


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, location: str, root: str | None = None, schema: StructType | None = None) -> None:
    """Point ``name`` at ``location``, creating the entry when it is new.

    Columns that the files have and the entry lacks are added to the entry
    first, so the switch to the new files is the last step.  ``schema`` names
    the columns of a folder that may still be empty.
    """
    if not table_exists(spark, name):
        ensure_database(spark, name, root or location)
        declared = f" ({_columns(schema)})" if schema is not None else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)}{declared} USING parquet LOCATION '{location}'")
        return
    add_columns(spark, name, schema if schema is not None else spark.read.parquet(location).schema)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def add_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Add the columns of ``schema`` that the table's entry lacks."""
    current = {f.name for f in spark.table(name).schema.fields}
    added = StructType([f for f in schema.fields if f.name not in current])
    if added.fields:
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({_columns(added)})")


def table_scan(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Read a table by name, registering ``location`` under it if the name is new."""
    if location is not None and not table_exists(spark, name):
        register_table(spark, name, location)
    return spark.table(name)


def drop_table_entry(spark: SparkSession, name: str) -> str | None:
    """Remove a table from the catalog and return the location left behind.

    Tables are external, so their files stay where they are.
    """
    location = table_location(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    return location


def evolve_schema(df: DataFrame, existing: StructType) -> DataFrame:
    """Lay ``df`` out in the shape of an existing table, widened by new columns.

    Existing columns keep their order; those ``df`` lacks are NULL; columns
    new to the table are appended in ``df``'s order.  A column whose type
    differs between the two is an error, not a conversion.
    """
    incoming = {f.name: f.dataType for f in df.schema.fields}
    conflicts = [
        f"{f.name}: {f.dataType.simpleString()} vs {incoming[f.name].simpleString()}"
        for f in existing.fields
        if f.name in incoming and incoming[f.name] != f.dataType
    ]
    if conflicts:
        raise SchemaConflictError("type conflict on " + ", ".join(conflicts))
    known = {f.name for f in existing.fields}
    cols = [
        F.col(f"`{f.name}`") if f.name in incoming else F.lit(None).cast(f.dataType).alias(f.name)
        for f in existing.fields
    ]
    cols += [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in known]
    return df.select(cols)


def new_version_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"


def snapshot_overwrite(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    skip_empty: bool = True,
) -> str | None:
    """Replace table ``name``'s contents with ``df`` and register it.

    With ``skip_empty`` an input with no rows leaves the previous table as it
    is and returns None.  Columns the table had and ``df`` lacks stay, as
    NULL; new columns are appended.  Returns the new location.
    """
    if skip_empty and df.isEmpty():
        return None
    if table_exists(spark, name):
        df = evolve_schema(df, spark.table(name).schema)
    location = new_version_path(root, name)
    df.write.parquet(location)
    register_table(spark, name, location, root)
    return location


def append_rows(spark: SparkSession, df: DataFrame, name: str, root: str) -> str:
    """Append ``df`` to table ``name`` in place; create the table when missing.

    New files are moved into the table's folder one by one at the end of the
    job, so a crash at that point can leave some of them; ``append_generation``
    adds rows all at once.  Columns new to the table are added to its entry
    first.  Returns the table's location.
    """
    if not table_exists(spark, name):
        df.write.parquet(location := new_version_path(root, name))
        register_table(spark, name, location, root)
        return location
    aligned = evolve_schema(df, spark.table(name).schema)
    add_columns(spark, name, aligned.schema)
    location = table_location(spark, name)
    aligned.write.mode("append").parquet(location)
    spark.catalog.refreshTable(name)
    return location


def folder_bytes(spark: SparkSession, location: str) -> int:
    """Total size of the files under a folder, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def compact_table(
    spark: SparkSession,
    name: str,
    root: str,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    source_location: str | None = None,
) -> str:
    """Rewrite a table's many small files as few files of about ``target_bytes``.

    Rows do not change.  The rewrite goes to a new folder and the table is
    switched to it at once; ``source_location`` (for example a stream sink)
    is read and left untouched.  Output files are merged from input splits
    without a shuffle.
    """
    location = source_location or table_location(spark, name)
    df = spark.read.parquet(location) if source_location else spark.table(name)
    files = max(1, math.ceil(folder_bytes(spark, location) / target_bytes))
    target = new_version_path(root, name)
    df.coalesce(files).write.parquet(target)
    register_table(spark, name, target, root)
    return target


# A generational table's folder holds one ``gen-*`` folder per load.  Each is
# written under a ``_staging-*`` name and renamed into place, so a load appears
# whole; readers list the table folder recursively and skip names starting
# with an underscore.
GENERATION_OPTIONS = "OPTIONS (recursiveFileLookup 'true')"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Make the folder if it does not exist."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def folder_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _add_generation(spark: SparkSession, df: DataFrame, location: str) -> None:
    """Write ``df`` in parallel, in files of the session's advisory size."""
    tag = uuid.uuid4().hex
    staging = f"{location.rstrip('/')}/_staging-{tag}"
    df.hint("rebalance").write.parquet(staging)
    move_folder(spark, staging, f"{location.rstrip('/')}/gen-{tag}")


def append_generation(spark: SparkSession, df: DataFrame, name: str, root: str) -> None:
    """Append ``df`` to generational table ``name`` as one new generation.

    The rows are written in parallel and appear all at once; earlier
    generations are not rewritten.
    """
    if table_exists(spark, name):
        add_columns(spark, name, df.schema)
    else:
        ensure_database(spark, name, root)
        spark.sql(
            f"CREATE TABLE {quote_name(name)} ({_columns(df.schema)}) USING parquet {GENERATION_OPTIONS} "
            f"LOCATION '{new_version_path(root, name)}'"
        )
    _add_generation(spark, evolve_schema(df, spark.table(name).schema), table_location(spark, name))
    spark.catalog.refreshTable(name)


def compact_generations(spark: SparkSession, name: str, root: str) -> str:
    """Merge all generations of ``name`` into one, in a new version folder.

    The table is switched to the new folder in one ``SET LOCATION``; the old
    folder stays readable by queries already running.
    """
    target = new_version_path(root, name)
    _add_generation(spark, spark.table(name), target)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)
    return target


def publish_folder(spark: SparkSession, df: DataFrame, target: str) -> bool:
    """Write ``df`` to ``target`` all at once, unless ``target`` already exists.

    The rows are written under a unique ``_pending-*`` name beside the
    target and renamed into place, so the target appears whole or not at
    all.  When the target exists (an earlier attempt got that far) nothing
    is replaced and False is returned; the pending copy stays, ignored by
    readers.
    """
    parent, leaf = target.rstrip("/").rsplit("/", 1)
    pending = f"{parent}/_pending-{leaf.replace('=', '-')}-{uuid.uuid4().hex}"
    dst, fs = _fs(spark, target)
    if fs.exists(dst):
        return False
    df.write.parquet(pending)
    src, _ = _fs(spark, pending)
    if fs.exists(dst):
        return False
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {target}")
    return True


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that is complete; the target must not exist."""
    src, fs = _fs(spark, source)
    dst, _ = _fs(spark, target)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not publish {target}")
