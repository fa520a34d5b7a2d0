"""Consumer group lag and health, computed from `topic_records` and `offset_commits`."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import first_matching_name, is_true, zero_if_null
from millrace.functions.times import (
    HOUR,
    explode_hours,
    timestamp_literal,
    truncate_time,
)
from millrace.session import broadcast_if_small, materialized
from millrace.sources.topics import OFFSET_KEYS, PARTITION_KEYS

SUBSCRIPTION_KEY = ["consumer_group", "cluster_id", "topic"]
CONSUMER_OFFSET_KEY = ["consumer_group", *PARTITION_KEYS]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition, even if it rewound the offset."""
    return commits.groupBy(*CONSUMER_OFFSET_KEY).agg(
        F.max_by("next_offset", F.struct("committed_at", "commit_id")).alias(
            "committed_offset"
        ),
        F.max("committed_at").alias("last_commit_at"),
    )


def compute_current_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute log end offset minus committed offset for every partition of each group's subscribed topics."""
    offset_ranges = records.groupBy(*PARTITION_KEYS).agg(
        F.min("log_offset").alias("start_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
    )
    subscribed_partitions = (
        commits.select(*SUBSCRIPTION_KEY)
        .distinct()
        .join(offset_ranges, ["cluster_id", "topic"])
    )
    lag = F.col("end_offset") - F.coalesce("committed_offset", "start_offset")
    return subscribed_partitions.join(
        get_latest_commits(commits), CONSUMER_OFFSET_KEY, "full"
    ).select(
        *CONSUMER_OFFSET_KEY,
        "end_offset",
        "committed_offset",
        F.greatest(lag, F.lit(0)).alias("offset_lag"),
    )


def compute_lag_history(
    records: DataFrame, commits: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute lag per group and topic at each hour boundary from `start` to `end`, using only earlier events."""
    end_offsets = _hourly_running_max(
        records, PARTITION_KEYS, "appended_at", F.col("log_offset") + 1, start, end
    )
    commit_struct = F.struct("committed_at", "commit_id", "next_offset")
    committed_offsets = _hourly_running_max(
        commits, CONSUMER_OFFSET_KEY, "committed_at", commit_struct, start, end
    )
    lag = F.greatest(F.col("ends.value") - F.col("cursors.value.next_offset"), F.lit(0))
    return (
        committed_offsets.alias("cursors")
        .join(end_offsets.alias("ends"), [*PARTITION_KEYS, "as_of"])
        .groupBy("consumer_group", "topic", "as_of")
        .agg(
            F.count("*").alias("active_partitions"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def _hourly_running_max(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    value: Column,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the running maximum of `value` per key and `as_of` hour. Pre-aggregates by hour before windowing."""
    visible_from = F.greatest(
        truncate_time("hour", time_col) + HOUR, timestamp_literal(start)
    ).alias("since")
    hourly = (
        df.filter(F.col(time_col) < timestamp_literal(end))
        .groupBy(*keys, visible_from)
        .agg(F.max(value).alias("value"))
    )
    time_window = Window.partitionBy(*keys).orderBy("since")
    fill_until = F.coalesce(
        F.lead("since").over(time_window) - HOUR, timestamp_literal(end)
    )
    intervals = hourly.withColumns(
        {"value": F.max("value").over(time_window), "until": fill_until}
    )
    return intervals.select(
        *keys, explode_hours("since", "until").alias("as_of"), "value"
    )


def health(
    records: DataFrame, commits: DataFrame, now: datetime, max_age: timedelta
) -> DataFrame:
    """Count unconsumed records per group and topic, and classify each as 'ok', 'lagging' or 'stalled'.

    A group is lagging if an unconsumed record is older than `max_age`, and stalled if its last commit is too.
    """
    subscriptions = commits.groupBy(*SUBSCRIPTION_KEY).agg(
        F.max("committed_at").alias("last_commit_at")
    )
    partitions = records.select(*PARTITION_KEYS).distinct()
    subscribed = subscriptions.select(*SUBSCRIPTION_KEY).join(
        partitions, ["cluster_id", "topic"]
    )
    offsets = materialized(
        subscribed.join(
            get_latest_commits(commits).drop("last_commit_at"),
            CONSUMER_OFFSET_KEY,
            "left",
        )
    )
    is_pending = F.col("committed_offset").isNull() | (
        F.col("log_offset") >= F.col("committed_offset")
    )
    # Most records have been consumed by every group, so filter them out before the shuffle.
    min_offsets = offsets.groupBy(*PARTITION_KEYS).agg(
        F.min(F.struct("committed_offset")).alias("slowest")
    )
    backlog = records.join(
        broadcast_if_small(min_offsets.select(*PARTITION_KEYS, "slowest.*")),
        PARTITION_KEYS,
    ).filter(is_pending)
    pending = (
        backlog.select(*OFFSET_KEYS, "appended_at")
        .distinct()
        .join(broadcast_if_small(offsets), PARTITION_KEYS)
        .filter(is_pending)
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(
            F.count("*").alias("pending_records"),
            F.min("appended_at").alias("oldest_pending_at"),
        )
    )
    cutoff = timestamp_literal(now - max_age)
    status = first_matching_name(
        {
            "ok": ~is_true(F.col("oldest_pending_at") < cutoff),
            "stalled": F.col("last_commit_at") < cutoff,
            "lagging": F.lit(True),
        }
    )
    return subscriptions.join(pending, SUBSCRIPTION_KEY, "left").select(
        *SUBSCRIPTION_KEY,
        zero_if_null("pending_records").alias("pending_records"),
        "oldest_pending_at",
        "last_commit_at",
        status.alias("health"),
    )
