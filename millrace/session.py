"""Spark session configuration, the shared working directory and session-dependent helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.storage import Storage

# Required for correct results: timestamps are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Performance tuning only. Values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # Avoid sorting rows by partition when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JVM does not JIT-compile methods above this size, so Spark should split up such codegen stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow AQE to coalesce small partitions in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # With isolation enabled, each streaming query start gets a new class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Delete shuffle files as soon as an action completes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Maximum in-memory broadcast size, and the assumed ratio of in-memory size to Parquet file size.
BROADCAST_LIMIT_BYTES = 64 << 20
PARQUET_EXPANSION_FACTOR = 8
MAX_CONCURRENT_STEPS = 8


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession configured for this library. The Spark UI is disabled by default."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to an existing session."""
    for name, value in (
        filter_unset_settings(spark, PREFERRED_SETTINGS) | REQUIRED_SETTINGS
    ).items():
        spark.conf.set(name, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not already set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def is_setting_enabled(spark: SparkSession, setting: str) -> bool:
    """Return whether `setting` is set to true on the session."""
    return spark.conf.get(setting, "false").lower() == "true"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="millrace-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Like `checkpoint_dataframe`, but use Parquet for column pruning and a file-based `estimate_size_bytes`."""
    return _stored(rows, new_work_folder(rows.sparkSession, "materialized"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialized` whose output files are deleted on exit."""
    storage = Storage(spark, get_shared_folder(spark))
    scratch_dir = storage.new_folder("scratch-")
    try:
        yield lambda rows: _stored(
            rows, storage.url(storage.new_folder(f"{scratch_dir}/"))
        )
    finally:
        storage.delete_own(scratch_dir)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        rows.selectExpr("1").write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Returns the results in input order. Exceptions are raised only after all steps have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [pool.submit(inherit_job_group(step)) for step in steps]
    return [future.result() for future in futures]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and very large without statistics."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimated_rows(rows: DataFrame) -> int:
    """Return the row count from cache statistics, which task retries can distort, or fall back to `count()`."""
    row_count_stat = rows._jdf.queryExecution().optimizedPlan().stats().rowCount()
    return int(row_count_stat.get()) if row_count_stat.isDefined() else rows.count()


def is_empty(rows: DataFrame) -> bool:
    """Return whether a `cached` DataFrame is empty, scanning it only to confirm an estimate of zero rows."""
    return estimated_rows(rows) == 0 and rows.coalesce(1).isEmpty()


def fits_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is within Spark's auto-broadcast threshold. Skew isn't worth handling at this size."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated in-memory size of `rows` is at most `BROADCAST_LIMIT_BYTES`."""
    return estimate_size_bytes(rows) * PARQUET_EXPANSION_FACTOR <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` passes `fits_broadcast`; otherwise leave it unchanged for a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
