"""Session settings and shared folders used by the jobs.

Jobs write intermediate and published tables under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder must be shared storage on a
cluster; only a local-mode session may fall back to a fresh local folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """All lake times are UTC; text without a zone is read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  When neither is set and the session is local, a
    fresh local folder is made and set as the checkpoint directory; on a
    cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="lakesync-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/lakesync/{label}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared folder, so a lost executor only
    recomputes from the saved files."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def side_by_side(spark: SparkSession, work: Callable, items: Iterable, at_once: int) -> list:
    """``work(item)`` for every item, at most ``at_once`` at a time, in the order given.

    Spark runs the jobs of the calls together.  After the first failure no
    further call starts; those under way end first, then its error is raised.
    """
    failures, lock = [], threading.Lock()

    def attempt(item):
        if failures:
            return None
        try:
            return work(item)
        except Exception as error:
            with lock:
                failures.append(error)
            return None

    with ThreadPoolExecutor(at_once) as pool:
        results = list(pool.map(inheritable_thread_target(spark)(attempt), items))
    if failures:
        raise failures[0]
    return results


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SPARK_DEFAULT_LISTING_PARALLELISM = 10000
LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"
SPARK_DEFAULT_LISTING_THRESHOLD = 32
#: Up to so many folders or files are listed without a job.
LISTED_DIRECTLY = 100_000
IGNORE_LOCALITY = "spark.sql.sources.ignoreDataLocality"
LISTING_CACHE_BYTES = "spark.sql.hive.filesourcePartitionFileCacheSize"


def tune_file_listing(spark: SparkSession) -> None:
    """Keep Spark from listing landing paths in jobs that cost more than the listing.

    With more than a few dozen paths Spark lists them in a job with one task
    per path, up to 10,000 tasks, and every file's path and status travels back
    to the driver, several times a run.  So the driver lists up to
    ``LISTED_DIRECTLY`` paths by itself; beyond that, two tasks per core do.
    The places of the files' blocks aren't asked for: they take a call and some
    hundred bytes for each file, and small files gain nothing from them.
    Explicit settings are left alone: where each call to the store is slow, a
    lower threshold lists in parallel again.
    """
    if spark.conf.get(IGNORE_LOCALITY, "false") == "false":
        spark.conf.set(IGNORE_LOCALITY, "true")
    if int(spark.conf.get(LISTING_THRESHOLD, str(SPARK_DEFAULT_LISTING_THRESHOLD))) == SPARK_DEFAULT_LISTING_THRESHOLD:
        spark.conf.set(LISTING_THRESHOLD, str(LISTED_DIRECTLY))
    current = int(spark.conf.get(LISTING_PARALLELISM, str(SPARK_DEFAULT_LISTING_PARALLELISM)))
    if current == SPARK_DEFAULT_LISTING_PARALLELISM:
        wanted = min(SPARK_DEFAULT_LISTING_PARALLELISM, max(8, 2 * spark.sparkContext.defaultParallelism))
        spark.conf.set(LISTING_PARALLELISM, str(wanted))


@contextmanager
def listings_not_kept(spark: SparkSession) -> Iterator[None]:
    """Readers made in this block list their files, but leave no listing in the session's cache.

    A stream lists its files anew when it starts, so a listing kept from its
    definition would only take the driver's memory for every landed file twice.
    """
    kept = spark.conf.get(LISTING_CACHE_BYTES)
    spark.conf.set(LISTING_CACHE_BYTES, "0")
    try:
        yield
    finally:
        spark.conf.set(LISTING_CACHE_BYTES, kept)
