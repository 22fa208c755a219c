"""Reading relational tables over JDBC.

Executors read in parallel: a numeric split column and its bounds divide a
table into ``num_partitions`` key ranges, one query each.  Bounds only split
the read; they do not filter it.  Filters on the returned DataFrame are
pushed into the database's WHERE clause.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegralType, StringType

DEFAULT_FETCH_SIZE = 10000


@dataclass(frozen=True)
class Connection:
    """JDBC URL, driver class and connection properties (user, password, ...)."""

    url: str
    driver: str | None = None
    properties: dict = field(default_factory=dict)

    def options(self) -> dict:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def jdbc_scan(
    spark: SparkSession,
    conn: Connection,
    table_or_query: str,
    split_col: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """Read a table, or a query wrapped as a subquery, from a database.

    With ``split_col`` the read is divided into key ranges.  Without
    ``bounds`` they are fetched first with one small MIN/MAX query.
    """
    source = table_or_query
    if table_or_query.lstrip().lower().startswith("select"):
        source = f"({table_or_query}) q"
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", source).option(
        "fetchsize", fetch_size
    )
    if split_col:
        if bounds is None:
            bounds = key_bounds(spark, conn, source, split_col)
        if bounds is not None:
            lower, upper = bounds
            reader = (
                reader.option("partitionColumn", split_col)
                .option("lowerBound", lower)
                .option("upperBound", upper + 1)
                .option("numPartitions", num_partitions)
            )
    return reader.load()


def key_bounds(spark: SparkSession, conn: Connection, source: str, col: str) -> tuple[int, int] | None:
    """MIN and MAX of a numeric column, computed by the database."""
    probe = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("dbtable", f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {source}) b")
        .load()
        .first()
    )
    if probe is None or probe[0] is None:
        return None
    return int(probe[0]), int(probe[1])


#: Text keys are split by their first character, in case-insensitive databases too.
LEADING_CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyz"


def leading_character_predicates(col: str, parts: int) -> list[str]:
    """WHERE conditions that put every row in exactly one of ``parts`` + 1 reads.

    Hexadecimal ids and UUIDs spread evenly over them.  The last condition
    takes every other first character, empty text and NULL.
    """
    starts = {c: f"{col} LIKE '{c}%'" for c in LEADING_CHARACTERS}
    groups = [" OR ".join(list(starts.values())[i::parts]) for i in range(min(parts, len(starts)))]
    return [*groups, f"{col} IS NULL OR NOT ({' OR '.join(starts.values())})"]


def read_split(spark: SparkSession, conn: Connection, table: str, split_col: str, num_partitions: int = 8) -> DataFrame:
    """Read ``table`` in parallel if its columns allow it.

    A whole-number ``split_col`` gives key ranges and a text one groups of
    first characters.  A table without the column is read by one query.
    Letter case in the column's name makes no difference.
    """
    plain = jdbc_scan(spark, conn, table)
    key = next((f for f in plain.schema.fields if f.name.lower() == split_col.lower()), None)
    if key is None:
        return plain
    whole = isinstance(key.dataType, IntegralType) or (isinstance(key.dataType, DecimalType) and key.dataType.scale == 0)
    if whole:
        return jdbc_scan(spark, conn, table, split_col=key.name, num_partitions=num_partitions)
    if isinstance(key.dataType, StringType):
        options = {k: str(v) for k, v in conn.options().items() if k != "url"}
        predicates = leading_character_predicates(key.name, num_partitions)
        return spark.read.jdbc(conn.url, table, predicates=predicates, properties=options | {"fetchsize": str(DEFAULT_FETCH_SIZE)})
    return plain


def source_reader(spark: SparkSession, conn: Connection, schema: str | None = None, split_col: str = "id") -> Callable[[str], DataFrame]:
    """A function reading one source table by name, for the replication job."""

    def read(name: str) -> DataFrame:
        return read_split(spark, conn, f"{schema}.{name}" if schema else name, split_col)

    return read
