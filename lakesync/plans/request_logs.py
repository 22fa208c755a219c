"""Daily batch loads of dated request-log folders into an insert-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesync.operators.changes import insert_new
from lakesync.session import cut_lineage
from lakesync.sinks.tables import append_generation, compact_generations, table_exists
from lakesync.sources.files import dated_json_scan


def load_request_log(
    spark: SparkSession,
    prefix: str,
    table: str,
    root: str,
    as_of: str,
    backfill: bool = False,
    schema: StructType | None = None,
    compact: bool = False,
) -> DataFrame:
    """Load the feed's recent day folders, skipping files already loaded.

    Reads the folders of ``as_of`` and the day before (every folder with
    ``backfill``) with the target table's schema, keeps rows whose file base
    name is not yet in the table (rows of one read are not deduplicated) and
    appends them as one compacted generation, so a daily run writes only the
    day's rows.  With ``compact`` all generations are then merged into one,
    as after a backfill.  An existing table gives the schema; ``schema`` is
    needed only to create one.
    """
    exists = table_exists(spark, table)
    if exists:
        schema = StructType([f for f in spark.table(table).schema.fields if f.name != "input_file_name"])
    if schema is None:
        raise ValueError(f"{table} does not exist; pass the record schema to create it")
    read = dated_json_scan(spark, prefix, schema, as_of, backfill=backfill)
    if read is not None:
        # The files are parsed once; their keys are then looked at several times.
        new_rows = insert_new(spark.table(table), cut_lineage(read)) if exists else read
        append_generation(spark, new_rows, table, root)
        if compact:
            compact_generations(spark, table, root)
    return spark.table(table)
