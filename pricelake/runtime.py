"""Session configuration, shared scratch storage, checkpointing and size-checked broadcasts."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import pricelake
from pricelake.files import resolve_path

logger = logging.getLogger("pricelake")

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_REQUIRED_SETTINGS = {
    # Providers send duplicate keys within a JSON object; keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Pin the result scale of decimal division, which exact rounding depends on.
    "spark.sql.decimalOperations.allowPrecisionLoss": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_LOCAL_DEFAULTS = {
    # Listing a few years of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Quotes compress to ten bytes each, so even a few megabytes are worth parallelizing.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Allow AQE to coalesce the partitions of small cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders would force every stream to recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("pricelake")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Readers call this automatically."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    if is_local(spark):
        for name, default in _LOCAL_DEFAULTS.items():
            spark.conf.set(name, spark.conf.get(name, default))
    # Pickle the few Python task functions by value so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(pricelake)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pricelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique scratch path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/pricelake-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    The table survives executor loss, and downstream reads benefit from column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    _scoped_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, with lower fixed overhead but higher per-row cost than ``materialize``."""
    shared_folder(df.sparkSession)
    # New attribute IDs avoid ambiguous columns when the result is joined back to its input.
    return df.toDF(*df.columns).checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the tables that ``materialize`` writes in this context and delete them on exit."""
    table_paths: list[str] = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table_path in table_paths:
            file_system, path = resolve_path(spark, table_path)
            file_system.delete(path, True)


def total_bytes(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the size of ``columns`` in bytes.

    Counts 16 bytes per value plus the length of all strings, including those in arrays.
    """
    dtypes = dict(rows.dtypes)
    templates = {
        "string": "octet_length(`{0}`)",
        "array<string>": "octet_length(array_join(`{0}`, '')) + 16L * size(`{0}`)",
    }
    string_sizes = [
        f"coalesce({templates[dtypes[c]].format(c)}, 0)"
        for c in columns
        if dtypes[c] in templates
    ]
    row_size = " + ".join([f"{16 * len(columns)}L", *string_sizes])
    return F.expr(f"coalesce(sum({row_size}), 0)")


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Hint a broadcast join if ``rows`` fits the broadcast limit, otherwise a sort-merge join.

    Estimating the size scans ``rows``, so materialize it or pass a ``size`` from ``total_bytes``.
    """
    if size is None:
        size = rows.agg(total_bytes(rows, rows.columns)).first()[0]
    return F.broadcast(rows) if size <= BROADCAST_LIMIT_BYTES else rows.hint("merge")


def key_lookup(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``rows``, checkpointed for use in a potentially skewed join.

    Spark splits a skewed join partition only if neither side comes directly from an aggregate.
    """
    return broadcast_if_small(checkpoint(rows.select(*keys).distinct()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
