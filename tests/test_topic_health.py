"""Test CRC-32-based topic metrics against plain Python reference implementations, since DuckDB lacks CRC-32."""

import heapq
import zlib
from collections import Counter, defaultdict
from datetime import datetime

from millrace.operators.topic_admin import plan_rebalance
from millrace.plans import topic_health
from millrace.sources.topics import OFFSET_KEYS, PARTITION_KEYS
from tests.support import assert_rows_equal, create_input_df, read_input_rows


def values(record: dict, columns: list[str]) -> tuple:
    return tuple(record[column] for column in columns)


def test_partition_skew_metrics(spark, odd_dir):
    records = read_input_rows(odd_dir, "topic_records", *OFFSET_KEYS)
    partitions = defaultdict(list)
    expected = []
    topic_sizes = Counter(values(record, PARTITION_KEYS[:2]) for record in records)
    for record in records:
        partitions[values(record, PARTITION_KEYS)].append(record)
    for topic_partition, partition_records in partitions.items():
        key_counts = Counter(
            record["msg_key"] for record in partition_records if record["msg_key"]
        )
        payload_bytes = sum(
            len(record["msg_value"] or b"") for record in partition_records
        )
        moved_count = sum(
            count
            for key, count in key_counts.items()
            if zlib.crc32(key) % 24 != topic_partition[2]
        )
        load_ratio = 12 * len(partition_records) / topic_sizes[topic_partition[:2]]
        expected.append(
            (
                *topic_partition,
                len(partition_records),
                payload_bytes,
                load_ratio,
                len(key_counts),
                max(key_counts.values(), default=0),
                moved_count,
            )
        )
    assert_rows_equal(topic_health.topic_partition_skew(spark, odd_dir), expected)


def test_rebalance_assigns_contiguous_offsets_and_preserves_partition_order(
    spark, odd_dir, spread_out
):
    expected = []
    next_offsets = Counter()
    partitions = defaultdict(list)
    for record in sorted(
        read_input_rows(odd_dir, "topic_records", *OFFSET_KEYS),
        key=lambda record: values(record, OFFSET_KEYS),
    ):
        partitions[values(record, PARTITION_KEYS)].append(record)
    for record in heapq.merge(
        *partitions.values(), key=lambda record: record["appended_at"]
    ):
        new_partition = (
            zlib.crc32(record["msg_key"]) if record["msg_key"] else record["log_offset"]
        ) % 24
        topic_partition = record["cluster_id"], record["topic"], new_partition
        expected.append(
            (*values(record, OFFSET_KEYS), new_partition, next_offsets[topic_partition])
        )
        next_offsets[topic_partition] += 1
    assert_rows_equal(topic_health.topic_rebalance_plan(spark, odd_dir), expected)


def test_rebalance_preserves_order_for_key_spanning_partitions(spark):
    history = [(7, 0, 17), (2, 0, 20), (2, 1, 19), (7, 1, 21)]
    records = [
        {
            "msg_key": b"k",
            "partition_no": partition,
            "log_offset": offset,
            "appended_at": datetime(2024, 1, day),
        }
        for partition, offset, day in history
    ]
    plan = (
        plan_rebalance(create_input_df(spark, "topic_records", records), 24)
        .orderBy("new_offset")
        .collect()
    )
    assert [(row.partition_no, row.log_offset) for row in plan] == [
        entry[:2] for entry in history
    ]
