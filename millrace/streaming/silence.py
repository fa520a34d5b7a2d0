"""Alerts for market data venues that have stopped sending quotes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.times import interval_text, seconds_between
from millrace.operators.merge import MergeSpec, merge_into
from millrace.session import cached
from millrace.sources.commits import Stamp
from millrace.sources.versioned import VersionedTable
from millrace.streaming.event_time import filter_on_time
from millrace.streaming.runner import Sink, batch_sink

ALERT_UPSERT = MergeSpec(["venue", "silent_from"], order_by=["silent_seconds"])


@dataclass(frozen=True)
class SilenceMonitor:
    """Keeps one row in `alerts` per feed gap longer than `limit`, and each venue's latest event time in `last_seen`.

    An alert is raised as soon as other venues advance event time past the limit. Its `resumed_at` stays
    null and its `silent_seconds` keeps increasing until the venue resumes sending quotes.
    """

    alerts: VersionedTable
    last_seen: VersionedTable
    limit: timedelta = timedelta(minutes=5)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "SilenceMonitor":
        return cls(
            VersionedTable(spark, f"{folder}/alerts"),
            VersionedTable(spark, f"{folder}/last_seen"),
        )

    def sink(self, quotes: DataFrame) -> Sink:
        """Monitor quotes for gaps. Min and max times per `limit`-sized window suffice, as no longer gap fits in one."""
        grouped = filter_on_time(quotes, "venue IS NOT NULL").groupBy(
            "venue", F.window("event_time", interval_text(self.limit))
        )
        activity_spans = grouped.agg(
            F.min("event_timestamp").alias("first"),
            F.max("event_timestamp").alias("last"),
        )
        return batch_sink(activity_spans.drop("window"), self._process, cache=True)

    def _process(self, activity_spans: DataFrame, stamp: Stamp) -> None:
        if self.last_seen.exists():
            activity_spans = activity_spans.unionByName(
                self.last_seen.read(), allowMissingColumns=True
            )
        resumed_at = F.lead("first").over(Window.partitionBy("venue").orderBy("last"))
        gaps = activity_spans.select(
            "venue", F.col("last").alias("silent_from"), resumed_at.alias("resumed_at")
        )
        with cached(gaps):
            max_event_time = gaps.agg(F.max("silent_from")).scalar()
            gap_seconds = seconds_between(
                "silent_from", F.coalesce("resumed_at", max_event_time)
            )
            exceeds_limit = F.col("silent_seconds") > self.limit.total_seconds()
            gap_alerts = gaps.withColumn("silent_seconds", gap_seconds).filter(
                exceeds_limit
            )
            merge_into(self.alerts, gap_alerts, ALERT_UPSERT, stamp)
            # Write `last_seen` last so that a retried batch starts from the same timestamps.
            open_gaps = gaps.filter("resumed_at IS NULL")
            self.last_seen.overwrite(
                open_gaps.selectExpr("venue", "silent_from AS last"), stamp
            )
