"""A scheduled monitor that records failed feed freshness and completeness checks as incidents.

Rows are first aggregated per feed and check time (`mark`), so later steps don't depend on a feed's volume. Failures
are represented as intervals, so a long outage costs no more than a short one. Internally, times are in microseconds.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.times import (
    from_micros,
    to_micros,
    timedelta_to_micros,
    in_time_range,
)
from millrace.operators.medallion import upsert_silver
from millrace.operators.merge import MergeSpec
from millrace.session import scratch
from millrace.sources.commits import Stamp
from millrace.sources.versioned import VersionedTable

EPOCH = datetime(1970, 1, 1)
INCIDENT_MERGE_SPEC = MergeSpec(
    ["feed", "slo", "opened_at"], order_by=["failed_checks"]
)


@dataclass(frozen=True)
class FeedMonitor:
    """Checks each feed at every multiple of `period` after its first row, using the rows received before that time.

    'freshness' fails unless a received `event_timestamp` is at most `max_age` old. 'completeness' fails if a row from
    the last period has a null in a `required` column. `incidents` has one row per sequence of consecutive failures.
    `feeds` stores each feed's latest event time and the last check time, so that each run reads only new rows.
    """

    incidents: VersionedTable
    feeds: VersionedTable
    required: Sequence[str] = ("trade_id", "position_value")
    max_age: timedelta = timedelta(minutes=5)
    period: timedelta = timedelta(minutes=5)

    def run(
        self, df: DataFrame, now: datetime, start: datetime | None = None
    ) -> DataFrame:
        """Run the pending checks up to `now` and return all incidents.

        Rows received before `start` are ignored.
        """
        period_micros = timedelta_to_micros(self.period)
        stamp = Stamp(
            writer="last mark", batch=(now - EPOCH) // self.period * period_micros
        )
        if self.feeds.has_applied(stamp):
            return self.incidents.read()
        last_check = self.feeds.last_batch(stamp.writer)
        next_check = stamp.batch + period_micros
        new_rows = df.filter(
            in_time_range(
                "received_at", start, EPOCH + timedelta(microseconds=stamp.batch)
            )
        )
        if last_check is not None:
            new_rows = new_rows.filter(
                in_time_range(
                    "received_at", EPOCH + timedelta(microseconds=last_check), None
                )
            )

        with scratch(df.sparkSession) as materialize:
            check_stats = materialize(self._marks(new_rows, last_check))
            intervals = self._failed_spans(check_stats, next_check)
            if last_check is not None:
                intervals = intervals.union(self._open_at(last_check))
            upsert_silver(
                self.incidents,
                materialize(self._joined_up(intervals, next_check)),
                INCIDENT_MERGE_SPEC,
            )
            # Commit the state last: a run that fails before this is reprocessed and produces the same incidents.
            self.feeds.overwrite(
                check_stats.groupBy("feed").agg(F.max("newest").alias("newest")), stamp
            )
        return self.incidents.read()

    def _mark_after(self, time_micros: Column) -> Column:
        period_micros = timedelta_to_micros(self.period)
        return time_micros - F.pmod(time_micros, F.lit(period_micros)) + period_micros

    def _marks(self, df: DataFrame, last_check: int | None) -> DataFrame:
        """Aggregate new rows per feed and check time. Known feeds are included from the first new check."""
        events = df.select(
            "feed",
            self._mark_after(to_micros("received_at")).alias("mark"),
            to_micros("event_timestamp").alias("newest"),
            (~all_not_null(self.required)).alias("incomplete"),
        )
        if last_check is not None:
            known_feeds = self.feeds.read().select(
                "feed", self._mark_after(F.lit(last_check)), "newest", F.lit(False)
            )
            events = events.union(known_feeds)
        return events.groupBy("feed", "mark").agg(
            *[F.max(name).alias(name) for name in ("newest", "incomplete")]
        )

    def _failed_spans(self, stats: DataFrame, next_check: int) -> DataFrame:
        """Return the half-open intervals [`opens`, `closes`) in which every check fails."""
        window = Window.partitionBy("feed").orderBy("mark")
        stale_from = self._mark_after(
            F.max("newest").over(window) + timedelta_to_micros(self.max_age)
        )
        stale = stats.select(
            "feed",
            F.lit("freshness").alias("slo"),
            F.greatest("mark", stale_from).alias("opens"),
            F.coalesce(F.lead("mark").over(window), F.lit(next_check)).alias("closes"),
        )
        incomplete = stats.filter("incomplete").select(
            "feed", F.lit("completeness"), "mark", self._mark_after(F.col("mark"))
        )
        return stale.filter("opens < closes").union(incomplete)

    def _open_at(self, check_time: int) -> DataFrame:
        """Return the incidents that were open at `check_time`, as intervals ending with that check."""
        start = to_micros("opened_at")
        end = to_micros("closed_at")
        open_incidents = self.incidents.read().filter(
            (start <= check_time) & (end.isNull() | (end > check_time))
        )
        return open_incidents.select(
            "feed", "slo", start, self._mark_after(F.lit(check_time))
        )

    def _joined_up(self, intervals: DataFrame, next_check: int) -> DataFrame:
        """Merge adjacent intervals into incidents. An incident that extends to `next_check` is still open."""
        window = Window.partitionBy("feed", "slo").orderBy("opens")
        is_adjacent = F.lag("closes").over(window).eqNullSafe(F.col("opens"))
        return (
            intervals.withColumn("begins", F.when(~is_adjacent, F.col("opens")))
            .withColumn("begins", F.max("begins").over(window))
            .groupBy("feed", "slo", "begins")
            .agg(F.max("closes").alias("ends"))
            .select(
                "feed",
                "slo",
                from_micros("begins").alias("opened_at"),
                F.when(F.col("ends") < next_check, from_micros("ends")).alias(
                    "closed_at"
                ),
                F.expr(
                    f"(ends - begins) DIV {timedelta_to_micros(self.period)} AS failed_checks"
                ),
            )
        )
