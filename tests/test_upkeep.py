"""Test maintenance job guarantees beyond their output rows, and results that can't be expressed in SQL."""

import heapq
import json
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from millrace.domain import trades
from millrace.domain.recovery import reprocess
from millrace.operators.forwarding import Forwarder
from millrace.operators.incidents import FeedMonitor
from millrace.operators.medallion import upsert_silver
from millrace.operators.repairs import correct
from millrace.plans import upkeep
from millrace.plans.publishing_sql import PUBLISH_EVENTS
from millrace.plans.schedule import LOAD_CUTOFFS
from millrace.sources.topics import OFFSET_KEYS, HEADERS_TYPE
from tests.support import (
    assert_rows_equal,
    create_df,
    create_input_df,
    read_input_rows,
    run_sql,
)

START = datetime(2031, 5, 4)


def minute(number: float) -> datetime:
    return START + timedelta(minutes=number)


def test_offset_migration_does_not_skip_unread_records(spark, odd_dir, spread_out):
    old_partitions = defaultdict(list)
    new_partitions = defaultdict(list)
    group_offsets = defaultdict(dict)
    expected = []
    for record in sorted(
        read_input_rows(odd_dir, "topic_records", *OFFSET_KEYS),
        key=lambda row: [row[c] for c in OFFSET_KEYS],
    ):
        old_partitions[
            record["cluster_id"], record["topic"], record["partition_no"]
        ].append(record)
    for record in heapq.merge(
        *old_partitions.values(), key=lambda row: row["appended_at"]
    ):
        key = record["msg_key"]
        fallback_partition = record["partition_no"] + 12 * (record["log_offset"] % 2)
        new_partitions[
            record["cluster_id"],
            record["topic"],
            (zlib.crc32(key) if key else fallback_partition) % 24,
        ].append(record)
    for row in sorted(
        read_input_rows(odd_dir, "offset_commits"),
        key=lambda row: (row["committed_at"], row["commit_id"]),
    ):
        group_offsets[row["consumer_group"], row["cluster_id"], row["topic"]][
            row["partition_no"]
        ] = row["next_offset"]
    for (group, *topic), committed_offsets in group_offsets.items():
        for partition in range(24):
            log = new_partitions[*topic, partition]
            unread_offsets = [
                n
                for n, row in enumerate(log)
                if row["log_offset"]
                >= committed_offsets.get(row["partition_no"], -(2**63))
            ]
            resume_offset = min(unread_offsets, default=len(log))
            reread_count = len(
                set(range(resume_offset, len(log))) - set(unread_offsets)
            )
            expected.append(
                (
                    group,
                    *topic,
                    partition,
                    len(log),
                    resume_offset,
                    len(unread_offsets),
                    reread_count,
                )
            )
    assert any(row[-2] for row in expected)
    assert_rows_equal(upkeep.consumer_offset_migration(spark, odd_dir), expected)


def test_published_messages_are_delivered_exactly_once_in_order(
    spark, odd_dir, spread_out
):
    delivered = upkeep.topic_forward_ordered(spark, odd_dir).collect()
    sink_partitions = {row.request_id: row.sink_partition for row in delivered}
    next_offsets = Counter()
    last_id_by_key = {}
    expected = []
    published_ids = {
        row[0] for row in run_sql(odd_dir, PUBLISH_EVENTS)[1] if row[-1] is None
    }
    requests = [
        row
        for row in read_input_rows(odd_dir, "send_requests", "request_id")
        if row["request_id"] in published_ids
    ]
    for row in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        request_id = row["request_id"]
        topic = row["topic"]
        key = row["msg_key"] or None
        partition = row["partition_no"]
        if partition in (None, -1):
            partition = (
                zlib.crc32(key.encode()) if key else sink_partitions[request_id]
            ) % 12
        load_index = sum(row["requested_at"] >= cutoff for cutoff in LOAD_CUTOFFS)
        previous_id = last_id_by_key.get((topic, partition, key)) if key else None
        expected.append(
            (
                request_id,
                topic,
                load_index,
                key,
                partition,
                next_offsets[topic, partition],
                previous_id,
            )
        )
        next_offsets[topic, partition] += 1
        last_id_by_key[topic, partition, key] = request_id
    assert expected
    assert_rows_equal(delivered, expected)


def test_missing_receipt_does_not_cause_redelivery_after_log_append(spark, new_table):
    schema = f"""topic string, key binary, value binary, headers {HEADERS_TYPE}, partition int, request_id bigint,
        requested_at timestamp_ntz, error string"""
    forwarder = Forwarder(new_table(), new_table(), new_table())
    for request_id, step in enumerate([forwarder.deliver, forwarder.run]):
        forwarder.log.append(
            create_df(
                spark, schema, [("t", b"k", b"v", [], None, request_id, START, None)]
            )
        )
        step()
    versions = forwarder.sink.resolve().version, forwarder.receipts.resolve().version
    forwarder.run()
    assert versions == (
        forwarder.sink.resolve().version,
        forwarder.receipts.resolve().version,
    )
    assert_rows_equal(
        forwarder.sink.read().select("request_id", "offset", "value"),
        [(0, 0, b"v"), (1, 1, b"v")],
    )
    assert_rows_equal(
        forwarder.receipts.read().select("log_version", "messages"), [(0, 1), (1, 1)]
    )


def test_retention_sweeps_expire_versions_and_prune_history(spark, sample_dir):
    sweeps = (
        upkeep.scheduled_retention_sweep(spark, sample_dir)
        .orderBy("layer", "swept_at")
        .collect()
    )
    assert [(row.oldest_version, row.history_versions) for row in sweeps] == [
        (0, 3),
        (1, 3),
        (2, 2),
    ] * 2
    assert [row.released_bytes > 0 for row in sweeps] == [
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert sweeps[2].oldest_rows == len(read_input_rows(sample_dir, "trade_events"))


def test_subsequent_runs_update_and_close_incidents(spark, new_table):
    rows = [
        {
            "feed": "a",
            "trade_id": trade_id,
            "position_value": 1.0,
            "event_timestamp": ts,
            "received_at": ts,
        }
        for trade_id, ts in [("t", minute(0)), (None, minute(21))]
    ]
    positions = create_input_df(spark, "risk_positions", rows)
    monitor = FeedMonitor(new_table(), new_table())
    for _ in range(2):
        assert_rows_equal(
            monitor.run(positions, minute(14)),
            [("a", "freshness", minute(10), None, 1)],
        )
    expected = [
        ("a", "freshness", minute(10), minute(25), 3),
        ("a", "completeness", minute(25), None, 1),
    ]
    assert_rows_equal(monitor.run(positions, minute(25)), expected)
    # Simulate a failure between the run's two commits.
    monitor.feeds.restore(0)
    assert_rows_equal(monitor.run(positions, minute(25)), expected)


def test_corrections_are_atomic_and_idempotent(spark, new_table):
    table = new_table()
    reference_df = create_df(spark, "k int, n int", [(1, 1), (2, 5), (3, 7)])
    table.append(create_df(spark, "k int, n int", [(1, 1), (2, 2)]))
    assert_rows_equal(
        correct(table, reference_df, ["k"], ["n"]).select("k", "before.n", "n"),
        [(2, 2, 5), (3, None, 7)],
    )
    assert (
        correct(table, reference_df, ["k"], ["n"]).isEmpty()
        and table.resolve().version == 1
    )
    assert_rows_equal(table.read(0), [(1, 1), (2, 2)])


def test_reprocessing_recovers_quoted_numbers_without_overwriting_newer_data(
    spark, new_table
):
    trade = {
        "event_date": "2031-05-04",
        "status": "NEW",
        "desk": "d",
        "instrument": "i",
        "side": "BUY",
        "quantity": 1,
    }
    prices = [
        ("a", " 1.5 "),
        ("b", 2),
        ("b", "3e0"),
        ("c", "4"),
        ("c", 5),
        ("d", "dear"),
    ]
    metadata = {
        "cluster_id": 1,
        "topic": trades.TOPIC,
        "partition_no": 0,
        "appended_at": START,
    }
    records = [
        metadata
        | {
            "log_offset": offset,
            "msg_value": json.dumps(trade | {"trade_id": key, "price": price}).encode(),
        }
        for offset, (key, price) in enumerate(prices)
    ]
    parsed = trades.parse_messages(create_input_df(spark, "topic_records", records))
    silver = new_table("event_date")
    quarantine = new_table()
    quarantine.append(trades.select_invalid_messages(parsed))
    upsert_silver(silver, trades.select_valid_messages(parsed), trades.UPSERT_MESSAGES)

    recovered = reprocess(quarantine, silver, trades.LENIENT_MESSAGE_FIELDS).select(
        *trades.TRADE_KEY, "outcome", "price"
    )
    day = date(2031, 5, 4)
    assert_rows_equal(
        recovered,
        [
            ("a", day, "inserted", 1.5),
            ("b", day, "updated", 3.0),
            ("c", day, "superseded", 5.0),
        ],
    )
    assert silver.resolve().version == 1
    assert_rows_equal(
        quarantine.read().select("log_offset", "reason"), [(5, "bad_price")]
    )
    assert (
        reprocess(quarantine, silver, trades.LENIENT_MESSAGE_FIELDS).isEmpty()
        and silver.changes(2).isEmpty()
    )
