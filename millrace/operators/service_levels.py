"""Freshness and completeness SLA checks for data feeds."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import first_matching_name, is_true
from millrace.functions.times import (
    HOUR,
    explode_hours,
    from_micros,
    timestamp_literal,
    is_weekend,
    to_micros,
    timedelta_to_micros,
    truncate_time,
    in_time_range,
)
from millrace.operators.ordered import summarize_gaps

# Time bucket width for gap detection. Each bucket of a feed's timestamps is sorted by a single task.
GAP_BUCKET_WIDTH = timedelta(minutes=1)


def freshness(
    df: DataFrame, key_col: str, time_col: str, now: datetime, max_age: timedelta
) -> DataFrame:
    """Return the age of the latest timestamp, the longest gap and the number of gaps over `max_age` per key.

    Timestamps after `now` are caused by clock skew and are not evidence of freshness, so they are ignored.
    """
    event_micros = F.when(
        F.col(time_col) <= timestamp_literal(now), to_micros(time_col)
    )
    gaps = summarize_gaps(
        df,
        [key_col],
        event_micros,
        timedelta_to_micros(GAP_BUCKET_WIDTH),
        long_step=timedelta_to_micros(max_age),
    )
    age_micros = to_micros(timestamp_literal(now)) - F.col("last")
    return gaps.select(
        key_col,
        from_micros("last").alias("latest_at"),
        (age_micros / 1e6).alias("age_seconds"),
        is_true(age_micros <= timedelta_to_micros(max_age)).alias("fresh"),
        (F.col("longest_step") / 1e6).alias("longest_gap_seconds"),
        F.col("long_steps").alias("breaches"),
    )


def completeness(
    df: DataFrame,
    key_col: str,
    time_col: str,
    id_col: str,
    start: datetime,
    end: datetime,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Compare observed and expected row counts per key and hour, and assign a `verdict`.

    The expected count is the key's median for the same hour of day and day type (weekday or weekend).
    """
    grouped = df.filter(in_time_range(time_col, start, end)).groupBy(
        key_col, truncate_time("hour", time_col).alias("hour_start")
    )
    hourly_counts = grouped.agg(F.count_distinct(id_col).alias("observed"))
    hour_start = explode_hours(
        timestamp_literal(start), timestamp_literal(end - HOUR)
    ).alias("hour_start")
    all_hours = (
        df.select(key_col)
        .distinct()
        .select(key_col, hour_start)
        .join(hourly_counts, [key_col, "hour_start"], "left")
    )
    baseline_window = Window.partitionBy(
        key_col, F.hour("hour_start"), is_weekend("hour_start")
    )
    observed = F.col("observed")
    verdict = first_matching_name(
        {
            "missing": observed == 0,
            "short": observed < min_ratio * F.col("expected"),
            "ok": F.lit(True),
        }
    )
    expected = F.median("observed").over(baseline_window)
    return (
        all_hours.fillna(0, "observed")
        .withColumn("expected", expected)
        .withColumn("verdict", verdict)
    )
