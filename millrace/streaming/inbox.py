"""Streaming file sources for landing directories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.times import timestamp_literal
from millrace.session import is_setting_enabled
from millrace.sources.storage import Storage
from millrace.streaming.event_time import HEARTBEAT
from millrace.streaming.runner import LARGE_STATE_SETTING

# Bytes of Parquet input per task in a micro-batch. Bounds the batch's state and shuffle size.
BATCH_BYTES_PER_TASK = 32 << 20
# Lower limit for batches stored as on-heap state, which takes far more space than Parquet.
HEAP_BATCH_BYTES_PER_TASK = 2 << 20
BATCH_BYTES_SETTING = "spark.millrace.batchBytes"


def get_batch_bytes(spark: SparkSession, keeps_state: bool = False) -> int:
    """Return the micro-batch size: `spark.millrace.batchBytes` if set, otherwise enough for one wave of tasks."""
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    uses_heap_state = keeps_state and not is_setting_enabled(spark, LARGE_STATE_SETTING)
    bytes_per_task = (
        HEAP_BATCH_BYTES_PER_TASK if uses_heap_state else BATCH_BYTES_PER_TASK
    )
    return int(spark.conf.get(BATCH_BYTES_SETTING, None) or num_tasks * bytes_per_task)


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `path` using an explicit schema.

    If `max_bytes` is set, a backlog is processed in batches of that size, oldest file first.
    """
    Storage(spark, path).make_root()
    return _read_files(spark, path, schema, max_bytes)


def stream_existing_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Like `read_inbox`, but for an existing file or directory. Spark can only stream a single file via a glob."""
    parent_dir, _, name = path.rpartition("/")
    return _read_files(spark, f"{parent_dir}/{{{name}}}", schema, max_bytes)


def _read_files(
    spark: SparkSession, path: str, schema: StructType | str, max_bytes: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(path)


def send_heartbeat(spark: SparkSession, path: str, complete_until: datetime) -> None:
    """Signal to inbox readers that all rows received before `complete_until` have landed, so idle windows can close.

    The heartbeat is written as a regular file, so it cannot be processed ahead of a backlog.
    """
    heartbeat_df = spark.range(1, numPartitions=1).select(
        timestamp_literal(complete_until).alias(HEARTBEAT)
    )
    heartbeat_df.write.mode("append").parquet(f"{path}/heartbeats")
