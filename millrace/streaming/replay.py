"""Replay stored tables as streams to reprocess historical data with the live streaming jobs."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.columns import quoted
from millrace.operators.layout import TARGET_FILE_BYTES
from millrace.session import (
    run_concurrently,
    estimate_size_bytes,
    overridden,
    filter_unset_settings,
)
from millrace.sources.storage import Storage
from millrace.streaming.event_time import HEARTBEAT
from millrace.streaming.inbox import get_batch_bytes, read_inbox
from millrace.streaming.runner import Sink, file_sink

# Sentinel later than the end of any window over timestamps with four-digit years.
END_OF_TIME = "TIMESTAMP_NTZ '+20000-01-01'"
NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
# With Spark's small default sample, range partition sizes vary by about 20%.
RANGE_SAMPLING_SETTINGS = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "5000"
}


@dataclass(frozen=True)
class _Feed:
    name: str
    rows: DataFrame
    arrival: str


class Replay:
    """Delivers stored tables to inbox directories in arrival order, one micro-batch at a time.

    Batches end at the timestamps in `cuts`. Input larger than `get_batch_bytes` is instead split evenly into batches
    of at most that size, so a job's state scales with the cluster size rather than the table size.
    """

    def __init__(self, spark: SparkSession, folder: str, cuts: Sequence[datetime]):
        self.spark = spark
        self.folder = folder
        self.cuts = cuts
        self.checkpoint = f"{folder}/checkpoint"
        self._storage = Storage(spark, folder)
        self._feeds: list[_Feed] = []
        self._keeps_state = False

    def inbox(
        self,
        df: DataFrame,
        arrival_column: str = "received_at",
        keeps_state: bool = False,
    ) -> str:
        """Register `df` for replay in `arrival_column` order (nulls last) and return its inbox path."""
        self._keeps_state |= keeps_state
        feed = _Feed(f"inbox-{len(self._feeds)}", df, arrival_column)
        self._feeds.append(feed)
        inbox = Storage(self.spark, self._storage.url(feed.name))
        inbox.make_root()
        return inbox.root

    def stream(
        self,
        df: DataFrame,
        arrival_column: str = "received_at",
        heartbeats: bool = False,
    ) -> DataFrame:
        """Return `df` as a stream. Stateful jobs need `heartbeats`: the final heartbeat closes all open windows."""
        if heartbeats:
            final_heartbeat = self.spark.range(1, numPartitions=1).selectExpr(
                f"{END_OF_TIME} AS {HEARTBEAT}"
            )
            df = df.unionByName(final_heartbeat, allowMissingColumns=True)
        return read_inbox(
            self.spark,
            self.inbox(df, arrival_column, keeps_state=heartbeats),
            df.schema,
        )

    def deliveries(self) -> Iterator[int]:
        """Deliver one batch to every inbox per iteration, and yield the number of batches remaining.

        Each table is split and staged in a single pass, so delivering a batch is just a directory rename.
        """
        total_bytes = sum(estimate_size_bytes(feed.rows) for feed in self._feeds)
        min_batches = math.ceil(
            total_bytes / get_batch_bytes(self.spark, self._keeps_state)
        )
        num_batches = max(min_batches, len(self.cuts) + 1)
        assign_batches = (
            self._at_cuts
            if min_batches <= 1
            else partial(_split_evenly_by_arrival, num_batches)
        )
        with overridden(self.spark, RANGE_SAMPLING_SETTINGS if min_batches > 1 else {}):
            run_concurrently(
                self.spark,
                *[
                    partial(self._stage, feed.name, assign_batches(feed))
                    for feed in self._feeds
                ],
            )
        for batch_index in range(num_batches):
            for feed in self._feeds:
                self._deliver(feed, batch_index)
            yield num_batches - 1 - batch_index

    def run(self, sink: Sink) -> StreamingQuery:
        """Replay all input into `sink` and return the finished query.

        The query is stopped before the last delivery and resumed from its checkpoint. Only that final run
        needs a no-data micro-batch to close windows; before that, the next delivery closes them.
        """
        # Each state partition adds files to every checkpoint, so default to one partition per core.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        sink = sink.with_settings(filter_unset_settings(self.spark, shuffle_settings))
        deliveries = self.deliveries()
        remaining = next(deliveries)
        with sink.with_settings({NO_DATA_BATCHES_SETTING: "false"}).running(
            self.checkpoint
        ) as query:
            query.processAllAvailable()
            while remaining > 1:
                remaining = next(deliveries)
                query.processAllAvailable()
        next(deliveries, None)
        return sink.with_settings({NO_DATA_BATCHES_SETTING: "true"}).run_available(
            self.checkpoint
        )

    def to_table(self, stream_df: DataFrame) -> DataFrame:
        """Replay all input, write `stream_df` to a Parquet table, and return that table as a batch DataFrame."""
        path = f"{self.folder}/output"
        self.run(file_sink(stream_df, path))
        return self.spark.read.schema(stream_df.schema.toDDL()).parquet(path)

    def _at_cuts(self, feed: _Feed) -> DataFrame:
        past_cutoff_flags = [
            f"if({feed.arrival} < TIMESTAMP_NTZ '{cutoff}', 0, 1)"
            for cutoff in self.cuts
        ]
        return feed.rows.selectExpr(
            "*", f"{' + '.join(past_cutoff_flags) or 0} AS _delivery"
        )

    def _stage(self, feed_name: str, df: DataFrame) -> None:
        df.write.partitionBy("_delivery").parquet(
            self._storage.url(f"staged/{feed_name}")
        )

    def _deliver(self, feed: _Feed, batch_index: int) -> None:
        staging_path = f"staged/{feed.name}/_delivery={batch_index}"
        inbox_path = f"{feed.name}/{batch_index}"
        if self._storage.exists(staging_path):
            self._storage.move(staging_path, inbox_path)
        else:
            feed.rows.filter("false").write.parquet(self._storage.url(inbox_path))


def _split_evenly_by_arrival(count: int, feed: _Feed) -> DataFrame:
    """Assign rows to `count` even batches in arrival order. Rows with the same arrival time may span batches."""
    files_per_batch = max(
        1, math.ceil(estimate_size_bytes(feed.rows) / count / TARGET_FILE_BYTES)
    )
    order_by = F.asc_nulls_last(feed.arrival), F.xxhash64(
        *map(quoted, feed.rows.columns)
    )
    partitioned = feed.rows.repartitionByRange(count * files_per_batch, *order_by)
    return partitioned.selectExpr(
        "*", f"spark_partition_id() DIV {files_per_batch} AS _delivery"
    )
