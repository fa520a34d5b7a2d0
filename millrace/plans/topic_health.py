"""Monitoring jobs for producers, topics and consumers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import HOUR
from millrace.operators import consumers, delivery_metrics, topic_admin, topic_stats
from millrace.plans.schedule import NOW, PERIOD_START, job, stored
from millrace.session import checkpoint_dataframe
from millrace.sources.inputs import read_input
from millrace.sources.topics import (
    DEAD_LETTER_TOPIC,
    DEFAULT_NUM_PARTITIONS,
    get_distinct_topic_records,
)

CONSUMER_PATIENCE = timedelta(minutes=5)


def _read_records_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "topic_records"), read_input(
        spark, data_dir, "offset_commits"
    )


@job
def producer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sent and failed message counts, bytes, latency, slow deliveries and success rate per topic.

    A dead letter counts as a failure for its original topic. A delivery is slow if it takes over 100 ms.
    """
    dead_letters = get_distinct_topic_records(
        read_input(spark, data_dir, "topic_records"), DEAD_LETTER_TOPIC
    )
    return delivery_metrics.compute_topic_metrics(
        read_input(spark, data_dir, "delivery_reports"), dead_letters
    )


@job
def producer_batch_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch utilization and failure counts per producer, topic and day.

    Utilization is relative to the 64 KB batch size. Very low utilization means that a longer linger time
    would reduce the number of requests.
    """
    return delivery_metrics.compute_batch_utilization(
        read_input(spark, data_dir, "delivery_reports")
    )


@job
def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50 and p99 delivery latency per topic, within a small rank error.

    Only successful deliveries are included. The delivery count and maximum latency are exact.
    """
    return delivery_metrics.compute_latency_percentiles(
        read_input(spark, data_dir, "delivery_reports")
    )


@job
def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current lag per consumer group and partition.

    Lag is the log end offset minus the last committed offset, clamped at zero. If a group has no
    committed offset, its lag is the full length of the log.
    """
    return consumers.compute_current_lag(*_read_records_and_commits(spark, data_dir))


@job
def consumer_lag_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    now: datetime = NOW,
) -> DataFrame:
    """Compute hourly lag per consumer group and topic to show pauses, stalls and recovery.

    Returns one row per group, topic and hour boundary in the period, based on the records appended and offsets
    committed before that time.
    """
    return consumers.compute_lag_history(
        *_read_records_and_commits(spark, data_dir), start + HOUR, now
    )


@job
def streaming_health_check(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check each consumer group's backlog and write lagging or stalled groups to an alert table.

    Returns one row per group, cluster and topic. A group is 'lagging' if an unconsumed record is over five
    minutes old, and 'stalled' if it also has not committed in that time.
    """
    report = checkpoint_dataframe(
        consumers.health(
            *_read_records_and_commits(spark, data_dir), now, CONSUMER_PATIENCE
        )
    )
    stored(spark, "consumer-alerts", report.filter("health <> 'ok'"))
    return report


@job
def throughput_slo(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    now: datetime = NOW,
) -> DataFrame:
    """Compute hourly throughput and peak load per topic, flagging hours below the SLO threshold.

    Every hour in the period has a row, so outages appear as zeros. The threshold is 25% of the topic's
    mean throughput.
    """
    return topic_stats.hourly_throughput(
        read_input(spark, data_dir, "topic_records"), start, now
    )


@job
def topic_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load, its hottest key and how many records would move if partitions were doubled.

    A `load_factor` of 1 is an even share of the load. Adding partitions does not fix skew caused by a single
    hot key.
    """
    return topic_stats.partition_load(
        read_input(spark, data_dir, "topic_records"), 2 * DEFAULT_NUM_PARTITIONS
    )


@job
def topic_rebalance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's partition and offset after doubling the partition count, preserving per-key order.

    Returns one row per record. Adding partitions in place would split a key's history across two partitions;
    copying the topic according to this plan avoids that.
    """
    return topic_admin.plan_rebalance(
        read_input(spark, data_dir, "topic_records"), 2 * DEFAULT_NUM_PARTITIONS
    )


@job
def topic_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partition count and disk space each topic needs from its observed peak traffic.

    Returns one row per cluster and topic. Partition capacity is measured from the data; `topic_admin.SizingConfig`
    defines the headroom, retention and replication factor.
    """
    return topic_admin.plan_capacity(read_input(spark, data_dir, "topic_records"))


@job
def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit exactly-once delivery by counting rereads, resends and missing offsets per partition.

    A reread is the same record fetched twice and indicates a consumer issue. A resend is the same key and
    value at a new offset and indicates a producer issue.
    """
    return topic_stats.audit_delivery(read_input(spark, data_dir, "topic_records"))


@job
def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that account for at least 1% of a topic's traffic.

    Hot keys cause partition skew. Returns one row per topic and hot key, with an estimated row count.
    """
    return topic_stats.find_hot_keys(read_input(spark, data_dir, "topic_records"))
