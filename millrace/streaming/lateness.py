"""Count late quotes and retain them for backfill instead of dropping them.

A quote's watermark is the maximum event time received in any earlier arrival minute, minus the allowed
delay. Lateness therefore depends only on the data, not on micro-batch boundaries.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.times import seconds_between, truncate_time
from millrace.operators.incremental import merge_partial_aggregates
from millrace.operators.medallion import auto_compacted
from millrace.session import broadcast_if_small, cached, run_concurrently
from millrace.sources.commits import Stamp
from millrace.sources.versioned import VersionedTable
from millrace.streaming.event_time import (
    ALLOWED_DELAY,
    with_event_watermark,
    deduplicate_stream,
)
from millrace.streaming.runner import Sink, batch_sink


@dataclass(frozen=True)
class LateQuotes:
    """Tracks late quotes: `counts` per venue and hour, the full rows in `late`, and watermark state in `clock`."""

    counts: VersionedTable
    late: VersionedTable
    clock: VersionedTable
    allowed_delay: timedelta = ALLOWED_DELAY

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "LateQuotes":
        table_names = "counts", "late", "clock"
        return cls(
            *[
                VersionedTable(spark, f"{folder}/{name}", auto_compact=True)
                for name in table_names
            ]
        )

    def sink(self, quotes: DataFrame) -> Sink:
        """Build a sink for a quote stream that arrives in `received_at` order."""
        has_valid_time = F.col("event_timestamp") <= F.col("received_at")
        watermarked = with_event_watermark(
            quotes, "received_at", self.allowed_delay, has_valid_time
        )
        return batch_sink(
            deduplicate_stream(watermarked, "quote_id").drop("event_time"),
            self._process,
            cache=True,
        )

    def _process(self, batch: DataFrame, stamp: Stamp) -> None:
        arrival_minute = truncate_time("minute", "received_at")
        with cached(
            self._minutes(batch.withColumn("minute", arrival_minute))
        ) as max_event_times:
            lag_seconds = seconds_between(
                "event_timestamp", F.col("newest_before") - self.allowed_delay
            )
            classified = batch.withColumn("minute", arrival_minute).join(
                broadcast_if_small(max_event_times), "minute"
            )
            classified = classified.select(
                *batch.columns,
                F.when(lag_seconds > 0, lag_seconds).alias("late_seconds"),
            )
            hourly_stats = classified.groupBy(
                "venue", truncate_time("hour", "event_timestamp").alias("window_start")
            ).agg(
                F.count_if(F.isnull("late_seconds")).alias("kept_rows"),
                F.count("late_seconds").alias("late_rows"),
                F.max("late_seconds").alias("max_late_seconds"),
            )
            run_concurrently(
                batch.sparkSession,
                lambda: auto_compacted(
                    self.late,
                    self.late.append(
                        classified.filter("late_seconds IS NOT NULL"), stamp
                    ),
                ),
                lambda: merge_partial_aggregates(
                    self.counts,
                    hourly_stats,
                    ["venue", "window_start"],
                    stamp,
                    {"max_late_seconds": F.max},
                ),
            )
            # Write the watermark state last so that a retried batch is classified exactly as on the first attempt.
            # Two minutes are enough: the latest may continue in the next batch, which then needs the one before it.
            self.clock.overwrite(
                max_event_times.orderBy(F.desc("minute"))
                .limit(2)
                .select("minute", "newest"),
                stamp,
            )

    def _minutes(self, batch: DataFrame) -> DataFrame:
        """Return the running maximum event time per arrival minute, both including and excluding that minute.

        The single window partition holds only one row per minute, regardless of the number of quotes.
        """
        event_times = batch.select("minute", F.col("event_timestamp").alias("newest"))
        if self.clock.exists():
            event_times = event_times.unionByName(self.clock.read())
        running_window = Window.partitionBy(F.lit(0)).orderBy("minute")
        preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            event_times.groupBy("minute")
            .agg(F.max("newest").alias("newest"))
            .select(
                "minute",
                F.max("newest").over(running_window).alias("newest"),
                F.max("newest").over(preceding_window).alias("newest_before"),
            )
        )
