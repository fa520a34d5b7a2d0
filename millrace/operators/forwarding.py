"""Deliver a topic log's published messages to a table exactly once, assigning per-partition offsets like a broker."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import zero_if_null
from millrace.operators.incremental import read_pending_changes
from millrace.operators.medallion import auto_compacted
from millrace.operators.ordered import with_preceding_aggregates
from millrace.session import broadcast_if_small
from millrace.sources.topics import (
    MESSAGE_COLUMNS,
    DEFAULT_NUM_PARTITIONS,
    partition_for_key,
)
from millrace.sources.versioned import CHANGE_TYPE, VersionedTable

TOPIC_PARTITION_KEYS = ["topic", "partition"]
SEND_ORDER = ["log_version", "requested_at", "request_id"]


@dataclass(frozen=True)
class Forwarder:
    """Forwards messages from `log` to `sink`. `receipts` stores counts per log version, topic and partition.

    Each sink commit records the log version it covers, and receipts are derived from the sink's change feed,
    so a failure at any point neither loses nor duplicates a message.
    """

    log: VersionedTable
    sink: VersionedTable
    receipts: VersionedTable
    partitions: int = DEFAULT_NUM_PARTITIONS

    def run(self) -> None:
        """Deliver new messages and record their receipts. Writes nothing if there is no new log version."""
        self.deliver()
        self.record()

    def deliver(self) -> None:
        """Append messages from new log versions, continuing `offset` from each partition's end offset.

        A message's partition is the explicit one if set, else derived from its key, else from a hash of its request id.
        """
        self.record()
        changes, stamp = read_pending_changes(self.log, self.sink)
        if self.sink.has_applied(stamp):
            return
        fallback_partition = F.pmod(
            F.xxhash64("request_id"), F.lit(self.partitions)
        ).cast("int")
        partitioned = (
            changes.filter(f"{CHANGE_TYPE} = 'insert' AND error IS NULL")
            .withColumn(
                "partition",
                F.coalesce(
                    "partition",
                    partition_for_key("key", self.partitions),
                    fallback_partition,
                ),
            )
            .withColumnRenamed("_commit_version", "log_version")
            .select(*MESSAGE_COLUMNS, *SEND_ORDER)
        )
        with_offsets = with_preceding_aggregates(
            partitioned, TOPIC_PARTITION_KEYS, SEND_ORDER, sums={"offset": F.lit(1)}
        )
        self.sink.append(self._continued(with_offsets), stamp.labelled("deliver"))

    def record(self) -> None:
        """Write receipts for deliveries that have none yet, including those from an interrupted run."""
        if not self.sink.exists():
            return
        delivered, stamp = read_pending_changes(self.sink, self.receipts)
        counts = delivered.groupBy("log_version", *TOPIC_PARTITION_KEYS).agg(
            F.count("*").alias("messages")
        )
        auto_compacted(
            self.receipts, self.receipts.append(counts, stamp.labelled("record"))
        )

    def _continued(self, messages: DataFrame) -> DataFrame:
        if not self.receipts.exists():
            return messages
        end_offsets = (
            self.receipts.read()
            .groupBy(*TOPIC_PARTITION_KEYS)
            .agg(F.sum("messages").alias("delivered"))
        )
        joined = messages.join(
            broadcast_if_small(end_offsets), TOPIC_PARTITION_KEYS, "left"
        )
        return joined.withColumn(
            "offset", F.col("offset") + zero_if_null("delivered")
        ).drop("delivered")


def with_previous_request_id(deliveries: DataFrame) -> DataFrame:
    """Add `previous_request_id`: the previous delivery with the same key in the partition. Null for null keys."""
    delivery = F.when(F.isnotnull("key"), F.struct("offset", "request_id"))
    with_previous = with_preceding_aggregates(
        deliveries,
        [*TOPIC_PARTITION_KEYS, "key"],
        ["offset"],
        maxima={"previous": delivery},
    )
    return with_previous.withColumn(
        "previous_request_id", F.col("previous.request_id")
    ).drop("previous")
