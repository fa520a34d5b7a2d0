"""Event-time watermarking, late data filtering and deduplication for streams.

Spark's watermark drops late rows per micro-batch, which would make results depend on batch boundaries.
This module instead determines lateness from each row's event time and arrival time. The watermark lags far
enough behind that it never drops an accepted row, so it only controls state eviction.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import as_column
from millrace.functions.times import interval_text
from millrace.session import is_setting_enabled

ALLOWED_DELAY = timedelta(minutes=10)
# Optional heartbeat rows set only this timestamp column. They advance the watermark while the stream is idle.
HEARTBEAT = "_heartbeat"
# Enables two-stage salted deduplication in `deduplicate_stream`. Must not change for an existing checkpoint.
SALT_SETTING = "spark.millrace.saltCopies"
# Spark's watermark starts at the Unix epoch and drops older rows, so `event_time` is shifted 2,000 years forward.
# The shift is a whole number of weeks, which preserves window boundaries.
TIME_SHIFT = timedelta(days=730_485)
# Spark treats a row exactly at the watermark as late, and stores the watermark with millisecond precision.
WATERMARK_MARGIN = timedelta(milliseconds=2)


def with_event_watermark(
    stream: DataFrame, time_col: str, delay: timedelta, keep: Column
) -> DataFrame:
    """Filter by `keep` and add a watermarked `event_time` column. Use `restore_timestamp` to recover `time_col`.

    Pass all predicates in `keep`: a later filter would be pushed below the watermark and drop the heartbeats.
    """
    heartbeat_time = F.col(HEARTBEAT).cast("timestamp") + TIME_SHIFT
    if HEARTBEAT not in stream.columns:
        stream = stream.withColumn(HEARTBEAT, F.lit(None))
    return (
        stream.filter(keep | heartbeat_time.isNotNull())
        .withColumn(
            "event_time",
            F.coalesce(heartbeat_time, F.col(time_col).cast("timestamp") + TIME_SHIFT),
        )
        .withWatermark("event_time", interval_text(delay + WATERMARK_MARGIN))
        .filter(~F.col("event_time").eqNullSafe(heartbeat_time))
        .drop(HEARTBEAT)
    )


def restore_timestamp(event_time: Column | str) -> Column:
    """Convert a shifted `event_time` or window boundary back to an unshifted `timestamp_ntz`."""
    return (as_column(event_time) - TIME_SHIFT).cast("timestamp_ntz")


def filter_on_time(
    stream: DataFrame, predicate: str = "true", once_per: str | None = None
) -> DataFrame:
    """Return rows that match `predicate` and were received within `ALLOWED_DELAY` of their `event_timestamp`.

    If `once_per` is set, deduplicate on that ID column and the event time.
    """
    event_timestamp = F.col("event_timestamp")
    received_at = F.col("received_at")
    is_on_time = received_at.between(event_timestamp, event_timestamp + ALLOWED_DELAY)
    on_time_df = with_event_watermark(
        stream, "event_timestamp", ALLOWED_DELAY, is_on_time & F.expr(predicate)
    )
    return deduplicate_stream(on_time_df, once_per) if once_per else on_time_df


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream from `with_event_watermark` on `id_col` and `event_time`.

    A key's state is evicted once the watermark passes it. All duplicates of a row are shuffled to one task.
    With `SALT_SETTING` enabled, a salted first pass spreads them across tasks, which handles skew from
    heavily duplicated keys at the cost of twice the state.
    """
    if is_setting_enabled(stream.sparkSession, SALT_SETTING):
        salted_df = stream.withColumn("_salt", F.spark_partition_id())
        stream = salted_df.dropDuplicates([id_col, "event_time", "_salt"]).drop("_salt")
    return stream.dropDuplicates([id_col, "event_time"])


def window_bounds(window_col: str = "window", prefix: str = "window") -> list[Column]:
    """Return a window struct's unshifted start and end as `<prefix>_start` and `<prefix>_end`."""
    return [
        restore_timestamp(F.col(window_col)[bound]).alias(f"{prefix}_{bound}")
        for bound in ("start", "end")
    ]
