"""Streaming sinks that run either continuously or until all available input has been processed."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import timedelta
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from millrace.session import (
    cached,
    is_setting_enabled,
    overridden,
    filter_unset_settings,
)
from millrace.sources.commits import Stamp

log = logging.getLogger(__name__)

# Enables `LARGE_STATE_SETTINGS` for new checkpoints. Otherwise state is kept on-heap, which is several times faster.
LARGE_STATE_SETTING = "spark.millrace.largeState"
# RocksDB keeps state off-heap, and changelog checkpointing writes only what changed.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STREAM_SETTINGS = {
    # Merging sessions before the shuffle keeps a hot key's events from all going to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
}
# A streaming query pins these for its own operators, but foreachBatch handlers run regular batch jobs.
HANDLER_SETTINGS = ["spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions"]
LOG_TIMEOUT_MS = 120_000

# A query copies its session's settings on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()
_LOGGED_SESSIONS: WeakSet[SparkSession] = WeakSet()

BatchHandler = Callable[[DataFrame, Stamp], object]


@dataclass(frozen=True)
class Sink:
    """A stream and its destination, which can be started from a checkpoint any number of times."""

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> "Sink":
        """Return a copy of this sink with additional Spark settings, such as `LARGE_STATE_SETTINGS`."""
        return replace(self, settings={**self.settings, **settings})

    def start(
        self, checkpoint: str, every: timedelta | None = timedelta(0)
    ) -> StreamingQuery:
        """Start the query in the background with trigger interval `every`, or an available-now trigger if None."""
        if every is None:
            writer = self.writer.trigger(availableNow=True)
        else:
            writer = self.writer.trigger(
                processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
            )
        defaults = STREAM_SETTINGS | (
            LARGE_STATE_SETTINGS
            if is_setting_enabled(self.spark, LARGE_STATE_SETTING)
            else {}
        )
        with _QUERY_START_LOCK, overridden(
            self.spark, {**filter_unset_settings(self.spark, defaults), **self.settings}
        ):
            if log.isEnabledFor(logging.INFO) and self.spark not in _LOGGED_SESSIONS:
                self.spark.streams.addListener(_ProgressLogger())
                _LOGGED_SESSIONS.add(self.spark)
            return writer.option("checkpointLocation", checkpoint).start()

    @contextmanager
    def running(
        self, checkpoint: str, every: timedelta | None = timedelta(0)
    ) -> Iterator[StreamingQuery]:
        """Run the query inside a `with` block. On exit, stop it and wait for all batch progress to be logged."""
        query = self.start(checkpoint, every)
        try:
            yield query
        finally:
            query.stop()
            if log.isEnabledFor(logging.INFO):
                self.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(
                    LOG_TIMEOUT_MS
                )

    def run_available(self, checkpoint: str) -> StreamingQuery:
        """Process all input that has arrived since the checkpoint, then stop and return the finished query."""
        with self.running(checkpoint, every=None) as query:
            query.awaitTermination()
        return query


def file_sink(stream_df: DataFrame, path: str) -> Sink:
    """Build a sink that appends to a Parquet table. Spark's file sink log guarantees exactly-once output."""
    return Sink(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", path),
    )


def batch_sink(
    stream_df: DataFrame, handler: BatchHandler, cache: bool = False
) -> Sink:
    """Build a sink that calls `handler(batch_df, stamp)` for every micro-batch.

    A batch may be retried after a failure; writes already committed with its stamp are then skipped. With
    `cache`, the batch is fully materialized once up front. This helps expensive batches and is required for stateful
    streams: their state is committed only if every partition is computed, even when all writes are skipped.
    """
    handler_settings = {
        name: stream_df.sparkSession.conf.get(name) for name in HANDLER_SETTINGS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch_df) if cache else nullcontext(), overridden(
            spark, handler_settings
        ):
            handler(batch_df, Stamp(writer=f"stream {query_id}", batch=batch_id))

    return Sink(
        stream_df.sparkSession, stream_df.writeStream.foreachBatch(process_batch)
    )


def iter_idle_periods(query: StreamingQuery, idle_timeout: timedelta) -> Iterator[None]:
    """Yield once per idle period, when a running query has caught up and received no input for `idle_timeout`."""

    def drain_and_get_offsets() -> list[str]:
        query.processAllAvailable()
        progress = query.lastProgress
        return (
            [source.endOffset for source in progress.sources]
            if progress is not None
            else []
        )

    last_idle_offsets = None
    previous_offsets = drain_and_get_offsets()
    while not query.awaitTermination(idle_timeout.total_seconds()):
        current_offsets = drain_and_get_offsets()
        if current_offsets == previous_offsets and current_offsets != last_idle_offsets:
            yield
            last_idle_offsets = current_offsets = drain_and_get_offsets()
        previous_offsets = current_offsets


class _ProgressLogger(StreamingQueryListener):
    """Logs the input row count, duration and state size of each micro-batch as soon as it completes."""

    def onQueryStarted(self, event) -> None:
        log.info("stream %s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        num_state_rows = sum(
            operator.numRowsTotal for operator in progress.stateOperators
        )
        metrics = (
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            num_state_rows,
        )
        log.info(
            "stream %s batch %d: %d rows in %d ms, %d rows of state",
            progress.id,
            *metrics,
        )

    def onQueryTerminated(self, event) -> None:
        log.info("stream %s ended: %s", event.id, event.exception or "stopped")
