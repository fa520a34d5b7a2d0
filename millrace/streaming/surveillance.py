"""Streaming trade surveillance: bookings enriched with quotes and risk scores, plus hourly aggregates per desk."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import HOUR, truncate_time
from millrace.operators.logistic import LogisticModel
from millrace.operators.medallion import auto_compacted
from millrace.session import cached, run_concurrently, is_empty
from millrace.sources.commits import Stamp
from millrace.sources.inputs import INPUT_SCHEMAS
from millrace.sources.versioned import VersionedTable
from millrace.streaming.event_time import (
    ALLOWED_DELAY,
    HEARTBEAT,
    WATERMARK_MARGIN,
    restore_timestamp,
)
from millrace.streaming.inbox import read_inbox
from millrace.streaming.joins import build_quote_slices, join_bookings_to_quotes
from millrace.streaming.runner import Sink, batch_sink, iter_idle_periods

DETAIL_COLUMNS = ["desk", "quantity", "venue", "status", "event_timestamp"]


@dataclass(frozen=True)
class SurveillancePipeline:
    """Streams files from `events` and `quotes` into `<target>/bookings` and `<target>/desk_hours`.

    `model` is the table path of a saved `LogisticModel`. State is keyed by row ID to avoid skew from high-volume
    instruments. Each hourly window is evicted from state in a single batch when it closes, and is written once.
    `max_bytes` limits the batch size when processing a backlog.
    """

    spark: SparkSession
    events: str
    quotes: str
    model: str
    target: str
    checkpoint: str
    max_bytes: int | None = None

    @property
    def bookings(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.target}/bookings",
            auto_compact=True,
            optimize_write=False,
        )

    @property
    def desk_hours(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.target}/desk_hours",
            auto_compact=True,
            optimize_write=False,
        )

    def run(self, idle_timeout: timedelta, until_quiet: bool = False) -> None:
        """Resume from the checkpoint, closing open hourly windows whenever no file arrives for `idle_timeout`.

        Later windows are still processed, but late rows for a closed window are dropped, so the timeout should exceed
        the longest expected gap. Runs indefinitely, or until the first idle timeout is handled if `until_quiet` is set.
        """
        with self.sink().running(self.checkpoint) as query:
            for _ in iter_idle_periods(query, idle_timeout):
                self._close_open_hours()
                query.processAllAvailable()
                if until_quiet:
                    return

    def sink(self) -> Sink:
        """Build the streaming sink. On its own, it closes a window only when both sources have advanced past it."""
        model = LogisticModel.load(VersionedTable(self.spark, self.model))
        bookings = self.bookings
        desk_hours = self.desk_hours

        def write_batch(batch: DataFrame, stamp: Stamp) -> None:
            # Most batches close no window and can be skipped, but the first must still create the tables.
            if bookings.exists() and desk_hours.exists() and is_empty(batch):
                return
            with cached(
                model.transform(join_bookings_to_quotes(batch, details=DETAIL_COLUMNS))
            ) as scored_df:
                run_concurrently(
                    batch.sparkSession,
                    lambda: auto_compacted(bookings, bookings.append(scored_df, stamp)),
                    lambda: auto_compacted(
                        desk_hours,
                        desk_hours.append(_aggregate_by_desk_hour(scored_df), stamp),
                    ),
                )

        events = self._landed(self.events, "trade_events")
        quotes = self._landed(self.quotes, "market_quotes")
        return batch_sink(
            build_quote_slices(events, quotes, width=HOUR, details=DETAIL_COLUMNS),
            write_batch,
            cache=True,
        )

    @property
    def _heartbeats(self) -> str:
        """Job-specific heartbeat directory, so heartbeats don't advance the watermarks of the sources' other readers."""
        return f"{self.target}/heartbeats"

    def _landed(self, source_dir: str, table_name: str) -> DataFrame:
        heartbeats_df = read_inbox(
            self.spark, self._heartbeats, f"{HEARTBEAT} timestamp_ntz"
        )
        source_df = read_inbox(
            self.spark, source_dir, INPUT_SCHEMAS[table_name], self.max_bytes
        )
        return source_df.unionByName(heartbeats_df, allowMissingColumns=True)

    def _close_open_hours(self) -> None:
        """Advance the watermark to the end of the latest hourly window with a booking in the state store."""
        if not self.bookings.exists():
            return
        pending_df = (
            self.spark.read.format("statestore")
            .load(self.checkpoint)
            .filter("key.event_id IS NOT NULL")
        )
        heartbeat_time = restore_timestamp(F.max("key.window.end")) + (
            ALLOWED_DELAY + WATERMARK_MARGIN
        )
        with cached(
            pending_df.agg(heartbeat_time.alias(HEARTBEAT)).dropna()
        ) as heartbeat_df:
            if not heartbeat_df.isEmpty():
                heartbeat_df.write.mode("append").parquet(self._heartbeats)


def _aggregate_by_desk_hour(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy(
        "desk", truncate_time("hour", "event_timestamp").alias("window_start")
    ).agg(
        F.count("*").alias("bookings"),
        F.count("quote_id").alias("quoted"),
        F.count_if("outside_spread").alias("outside_spread"),
        F.max("score").alias("max_score"),
    )
