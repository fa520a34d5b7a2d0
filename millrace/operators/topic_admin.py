"""Capacity planning and partition rebalancing for topics, based on observed traffic."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import zero_if_null, total
from millrace.functions.times import truncate_time
from millrace.operators.consumers import (
    CONSUMER_OFFSET_KEY,
    SUBSCRIPTION_KEY,
    get_latest_commits,
)
from millrace.operators.ordered import with_preceding_aggregates
from millrace.session import broadcast_if_small, materialized
from millrace.sources.topics import OFFSET_KEYS, PARTITION_KEYS, partition_for_key

TOPIC_KEYS = ["cluster_id", "topic"]


@dataclass(frozen=True)
class SizingConfig:
    """Headroom, retention and replication settings for capacity planning."""

    headroom: int = 2
    retention_days: int = 7
    replicas: int = 3


def plan_capacity(
    records: DataFrame, config: SizingConfig = SizingConfig()
) -> DataFrame:
    """Estimate each topic's partition count from its peak minute and disk space from its peak retention window.

    Per-partition throughput is the highest number of records per minute observed on any partition in the
    cluster. This is a lower bound on actual capacity, so the estimate errs towards more partitions.
    """
    record_size = F.expr(
        "coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) AS size"
    )
    deduplicated = records.select(
        *OFFSET_KEYS,
        truncate_time("minute", "appended_at").alias("minute"),
        record_size,
    ).distinct()
    sum_exprs = F.sum("records").alias("records"), F.sum("size").alias("size")
    daily_stats = (
        deduplicated.groupBy(*PARTITION_KEYS, "minute")
        .agg(F.count("*").alias("records"), total("size").alias("size"))
        .groupBy(*TOPIC_KEYS, "minute")
        .agg(*sum_exprs, F.max("records").alias("partition_peak"))
        .groupBy(*TOPIC_KEYS, F.unix_date(F.to_date("minute")).alias("day"))
        .agg(
            *sum_exprs,
            F.max("records").alias("peak"),
            F.max("partition_peak").alias("partition_peak"),
        )
        .withColumn(
            "proven", F.max("partition_peak").over(Window.partitionBy("cluster_id"))
        )
    )
    retention_window = (
        Window.partitionBy(*TOPIC_KEYS)
        .orderBy("day")
        .rangeBetween(1 - config.retention_days, 0)
    )
    return (
        daily_stats.withColumn("retained", F.sum("size").over(retention_window))
        .groupBy(*TOPIC_KEYS)
        .agg(
            F.sum("records").alias("records"),
            F.max("records").alias("peak_per_day"),
            F.max("peak").alias("peak_per_minute"),
            F.max("proven").alias("proven_per_partition"),
            F.ceil(F.max("peak") * config.headroom / F.max("proven")).alias(
                "partitions_needed"
            ),
            (F.max("retained") * config.replicas * config.headroom).alias(
                "disk_bytes_needed"
            ),
        )
    )


def plan_rebalance(
    records: DataFrame, num_partitions: int, fallback_col: Column | str = "log_offset"
) -> DataFrame:
    """Assign each record a `new_partition` and `new_offset` in a copy of its topic resized to `num_partitions`.

    Keyed records follow the producer's partitioner, and keyless records use `fallback_col` modulo `num_partitions`.
    New offsets are contiguous and start at 0. Records are ordered by timestamp, but those from the same source
    partition keep their relative order even if the broker's clock moved backwards.
    """
    fallback_partition = F.pmod(fallback_col, F.lit(num_partitions)).cast("int")
    target_partition = F.coalesce(
        partition_for_key("msg_key", num_partitions), fallback_partition
    ).alias("new_partition")
    assignments = records.select(
        *OFFSET_KEYS, target_partition, "appended_at"
    ).distinct()
    with_monotonic_time = with_preceding_aggregates(
        assignments, PARTITION_KEYS, ["log_offset"], maxima={"clock": "appended_at"}
    )
    with_monotonic_time = with_monotonic_time.withColumn(
        "clock", F.greatest("clock", "appended_at")
    ).drop("appended_at")
    sort_keys = ["clock", "partition_no", "log_offset"]
    return with_preceding_aggregates(
        with_monotonic_time,
        [*TOPIC_KEYS, "new_partition"],
        sort_keys,
        sums={"new_offset": F.lit(1)},
    ).drop("clock")


def plan_partition_doubling(records: DataFrame, num_partitions: int) -> DataFrame:
    """Plan a rebalance to twice `num_partitions`. Keyless records at even offsets stay in their partition."""
    return plan_rebalance(
        records,
        2 * num_partitions,
        F.col("partition_no") + num_partitions * F.pmod("log_offset", F.lit(2)),
    )


def translate_offsets(
    plan: DataFrame, commits: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute each consumer group's resume offset in every new partition of a `plan_rebalance` result.

    To avoid skipping records, a group resumes at its first unread record, or at the end offset if there is none.
    A new partition interleaves several source partitions, so some records may be consumed again; these are
    counted in `reread_records`. A source partition without a committed offset is treated as entirely unread.
    """
    plan = materialized(plan)
    new_partition_keys = [*TOPIC_KEYS, "new_partition"]
    assignment_counts = materialized(
        plan.groupBy(*PARTITION_KEYS, "new_partition").count()
    )
    subscriptions = commits.select(*SUBSCRIPTION_KEY).distinct()
    subscribed_partitions = subscriptions.join(
        assignment_counts.select(*PARTITION_KEYS).distinct(), TOPIC_KEYS
    )
    committed_offsets = materialized(
        subscribed_partitions.join(
            get_latest_commits(commits), CONSUMER_OFFSET_KEY, "left"
        )
    )
    unread_stats = (
        plan.join(broadcast_if_small(committed_offsets), PARTITION_KEYS)
        .filter("committed_offset IS NULL OR log_offset >= committed_offset")
        .groupBy("consumer_group", *new_partition_keys)
        .agg(
            F.min("new_offset").alias("first_unread"),
            F.count("*").alias("unread_records"),
        )
    )
    return (
        subscriptions.withColumn(
            "new_partition", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
        )
        .join(
            assignment_counts.groupBy(*new_partition_keys).agg(
                F.sum("count").alias("end_offset")
            ),
            new_partition_keys,
            "left",
        )
        .join(unread_stats, ["consumer_group", *new_partition_keys], "left")
        .select(
            "consumer_group",
            *new_partition_keys,
            zero_if_null("end_offset").alias("end_offset"),
            F.coalesce("first_unread", zero_if_null("end_offset")).alias(
                "resume_offset"
            ),
            zero_if_null("unread_records").alias("unread_records"),
        )
        .withColumn(
            "reread_records", F.expr("end_offset - resume_offset - unread_records")
        )
    )
