"""Topic traffic metrics: throughput, partition skew, delivery guarantees and hot keys."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import non_empty, zero_if_null, total
from millrace.functions.times import (
    HOUR,
    explode_hours,
    timestamp_literal,
    truncate_time,
    in_time_range,
)
from millrace.operators.ordered import summarize_gaps
from millrace.sources.topics import (
    OFFSET_KEYS,
    PARTITION_KEYS,
    DEFAULT_NUM_PARTITIONS,
    partition_for_key,
)

OFFSETS_PER_BLOCK = 1 << 20


def hourly_throughput(
    records: DataFrame, start: datetime, end: datetime, min_ratio: float = 0.25
) -> DataFrame:
    """Return the record count, bytes and peak records per minute for each topic and hour, including empty hours.

    `below_floor` flags hours whose record count is below `min_ratio` times the topic's hourly mean.
    """
    record_sizes = records.filter(in_time_range("appended_at", start, end)).select(
        *OFFSET_KEYS,
        truncate_time("minute", "appended_at").alias("minute"),
        F.octet_length("msg_value").alias("size"),
    )
    minute_stats = (
        record_sizes.distinct()
        .groupBy("topic", "minute")
        .agg(F.count("*").alias("n"), total("size").alias("size"))
    )
    hourly_stats = minute_stats.groupBy(
        "topic", truncate_time("hour", "minute").alias("hour_start")
    ).agg(
        F.sum("n").alias("records"),
        F.sum("size").alias("value_bytes"),
        F.max("n").alias("peak_per_minute"),
    )
    hour_start = explode_hours(
        timestamp_literal(start), timestamp_literal(end - HOUR)
    ).alias("hour_start")
    time_spine = records.select("topic").distinct().select("topic", hour_start)
    threshold = min_ratio * F.avg("records").over(Window.partitionBy("topic"))
    all_hours = time_spine.join(hourly_stats, ["topic", "hour_start"], "left").fillna(0)
    return all_hours.withColumn("below_floor", F.col("records") < threshold)


def partition_load(
    records: DataFrame,
    proposed_partitions: int,
    num_partitions: int = DEFAULT_NUM_PARTITIONS,
) -> DataFrame:
    """Return each partition's load factor, its hottest key's record count and how many records a resize would move."""
    record_sizes = records.select(
        *OFFSET_KEYS,
        non_empty("msg_key").alias("key"),
        F.octet_length("msg_value").alias("size"),
    )
    key_stats = (
        record_sizes.distinct()
        .groupBy(*PARTITION_KEYS, "key")
        .agg(F.count("*").alias("n"), total("size").alias("size"))
    )
    is_reassigned = partition_for_key("key", proposed_partitions) != F.col(
        "partition_no"
    )
    partition_stats = key_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("n").alias("records"),
        F.sum("size").alias("value_bytes"),
        F.count("key").alias("key_count"),
        zero_if_null(F.max(F.when(F.col("key").isNotNull(), F.col("n")))).alias(
            "top_key_records"
        ),
        total(F.when(is_reassigned, F.col("n"))).alias("moved_records"),
    )
    load_factor = (
        num_partitions
        * F.col("records")
        / F.sum("records").over(Window.partitionBy("cluster_id", "topic"))
    )
    return partition_stats.select(
        *PARTITION_KEYS,
        "records",
        "value_bytes",
        load_factor.alias("load_factor"),
        "key_count",
        "top_key_records",
        "moved_records",
    )


def audit_delivery(records: DataFrame) -> DataFrame:
    """Count duplicate reads, missing offsets and messages resent at a new offset for each partition."""
    offset_gaps = summarize_gaps(
        records, PARTITION_KEYS, "log_offset", OFFSETS_PER_BLOCK
    )
    # Group by a SHA-256 digest of the value to avoid shuffling payloads.
    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    grouped_messages = records.dropna(subset="msg_value").groupBy(
        *PARTITION_KEYS, "msg_key", digest
    )
    send_counts = grouped_messages.agg(F.count_distinct("log_offset").alias("sends"))
    resend_counts = send_counts.groupBy(*PARTITION_KEYS).agg(
        F.sum(F.col("sends") - 1).alias("resends")
    )
    return offset_gaps.join(resend_counts, PARTITION_KEYS, "left").selectExpr(
        *PARTITION_KEYS,
        "points AS records",
        "row_count - points AS rereads",
        "last - first + 1 - points AS missing_offsets",
        "coalesce(longest_step - 1, 0) AS longest_gap",
        "coalesce(resends, 0) AS resends",
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys with at least `min_share` of a topic's keyed rows. Keys below half that share are never reported.

    Uses one frequent-items sketch per topic, so it takes a single pass and shuffles only the sketches. With m
    counters, a count is overestimated by at most 3.5 / m of the rows, here well under half of `min_share`.
    """
    num_counters = 2 ** math.ceil(math.log2(20 / min_share))
    top_keys = F.expr(
        f"approx_top_k(hex(msg_key), {math.ceil(2 / min_share)}, {num_counters})"
    )
    keyed_records = records.filter(F.octet_length("msg_key") > 0)
    top_keys_by_topic = keyed_records.groupBy("topic").agg(
        F.count("*").alias("keyed_rows"), top_keys.alias("top")
    )
    return (
        top_keys_by_topic.select("topic", "keyed_rows", F.inline("top"))
        .filter(F.col("count") / F.col("keyed_rows") >= min_share)
        .selectExpr(
            "topic", "unhex(item) AS msg_key", "keyed_rows", "count AS estimated_rows"
        )
    )
