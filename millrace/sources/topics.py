"""Kafka source and sink helpers, and column definitions for topic records and messages.

Outgoing messages use the schema of Spark's Kafka sink. They are first written to a topic log, a versioned
table that makes publishing atomic and idempotent. `producer.forward` then passes new messages to `to_kafka`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import as_column, non_empty
from millrace.sources.versioned import VersionedTable

DEAD_LETTER_TOPIC = "events.dlq"
DEFAULT_NUM_PARTITIONS = 12
BATCH_BYTES = 65536

PARTITION_KEYS = ["cluster_id", "topic", "partition_no"]
OFFSET_KEYS = [*PARTITION_KEYS, "log_offset"]
LOG_ORDER = ["appended_at", "cluster_id", "partition_no", "log_offset"]
RAW_COLUMNS = ["msg_key", "msg_value", "headers"]
MESSAGE_COLUMNS = ["topic", "key", "value", "headers", "partition"]
HEADERS_TYPE = "array<struct<key:string,value:binary>>"

# Kafka producer settings for durable, idempotent sends, batched for at most five milliseconds.
PRODUCER_SETTINGS = {
    "acks": "all",
    "enable.idempotence": "true",
    "compression.type": "lz4",
    "batch.size": str(BATCH_BYTES),
    "linger.ms": "5",
}


def topic_log(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of published messages. `topic` has low cardinality, so partitioning by it needs no shuffle."""
    return VersionedTable(spark, path, partition_by=["topic"], optimize_write=False)


def get_distinct_topic_records(records_df: DataFrame, topic: str) -> DataFrame:
    """Return the records for `topic`, deduplicating any that were read more than once."""
    return records_df.filter(F.col("topic") == topic).distinct()


def partition_for_key(
    key: Column | str, num_partitions: int = DEFAULT_NUM_PARTITIONS
) -> Column:
    """Return the key's partition (unsigned CRC-32 modulo `num_partitions`), or null for a null or empty key."""
    return (F.crc32(non_empty(as_column(key).cast("binary"))) % num_partitions).cast(
        "int"
    )


def kafka_options(servers: str, settings: Mapping[str, str]) -> dict[str, str]:
    """Prefix client settings with `kafka.` so that Spark's connector passes them to the Kafka client."""
    return {
        f"kafka.{name}": value
        for name, value in {"bootstrap.servers": servers, **settings}.items()
    }


def to_kafka(
    messages_df: DataFrame, servers: str, settings: Mapping[str, str] | None = None
) -> DataFrameWriter:
    """Return a writer that sends `messages_df` to Kafka on `save()`. Requires the spark-sql-kafka package."""
    options = kafka_options(servers, {**PRODUCER_SETTINGS, **(settings or {})})
    return messages_df.select(*MESSAGE_COLUMNS).write.format("kafka").options(**options)


def from_kafka(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    cluster_id: int,
    **options: str,
) -> DataFrame:
    """Read a stream of topic records from Kafka. Requires the spark-sql-kafka package."""
    defaults = {
        "subscribe": ",".join(topics),
        "includeHeaders": "true",
        "startingOffsets": "earliest",
    }
    reader = spark.readStream.format("kafka").options(
        **(kafka_options(servers, {}) | defaults | options)
    )
    return to_topic_records(reader.load(), cluster_id)


def to_topic_records(kafka_df: DataFrame, cluster_id: int) -> DataFrame:
    """Map the columns of Spark's Kafka source to the `topic_records` schema."""
    return kafka_df.select(
        F.lit(cluster_id).cast("bigint").alias("cluster_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "headers",
    )
