"""Tests for the producer, dead-letter queue and schema registry. All payloads and schemas are synthetic."""

import json
import zlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.operators import dead_letters, producer, registry
from millrace.operators.schema_upgrade import upgrade_topics
from millrace.plans import publishing, publishing_sql
from millrace.sources import topics
from millrace.sources.inputs import read_input
from tests.odd_tables import schema_text
from tests.support import (
    assert_rows_equal,
    create_df,
    create_input_df,
    read_input_rows,
    run_sql,
)

NOON = datetime(2024, 1, 20, 12)


def create_schema_versions_df(spark, *schema_texts: str, first_version: int = 1):
    rows = [
        {
            "schema_id": version,
            "subject": "orders-value",
            "version_no": version,
            "schema_text": text,
        }
        for version, text in enumerate(schema_texts, first_version)
    ]
    return create_input_df(spark, "schema_versions", rows)


def records(spark, topic: str, *values):
    metadata = {"cluster_id": 1, "topic": topic, "partition_no": 0, "appended_at": NOON}
    rows = [
        metadata | {"log_offset": n, "msg_value": json.dumps(value).encode()}
        for n, value in enumerate(values)
    ]
    return create_input_df(spark, "topic_records", rows)


@pytest.mark.parametrize(
    "value, sent",
    [(producer.json_value, b'{"n": 1}'), (producer.avro_value, b"\0\0\0\0\1\2")],
)
def test_publish_is_idempotent(spark, tmp_path, value, sent):
    request = {
        "topic": "orders",
        "msg_key": "é",
        "headers": [{"key": "h", "value": "ü"}],
        "requested_at": NOON,
    }
    valid = request | {"request_id": 1, "payload": '{"n": 1}', "partition_no": 0}
    invalid = request | {"request_id": 2}
    log = topics.topic_log(spark, f"{tmp_path}/log")
    schemas_df = create_schema_versions_df(spark, schema_text(("n", "int")))
    for batch in ([valid, valid], [valid, invalid | {"payload": "{"}]):
        validated_df = producer.validate(
            create_input_df(spark, "send_requests", batch), schemas_df
        )
        producer.publish(log, producer.route(validated_df, value()))
    message, dlq_record = (
        log.read().orderBy("request_id").select(*topics.MESSAGE_COLUMNS).collect()
    )
    assert message == ("orders", "é".encode(), sent, [("h", "ü".encode())], 0)
    assert (
        dlq_record.topic,
        dlq_record.headers,
        json.loads(dlq_record.value)["payload"],
    ) == ("events.dlq", [], "{")
    assert_rows_equal(
        producer.count_outcomes_by_topic(log.read()), [("orders", 1, 1, 0, 0.5)]
    )


def test_arbitrary_rows_can_be_sent_as_events(spark):
    events_df = create_df(spark, "id int, n int", [(1, 5), (2, None)])
    requests_df = producer.build_send_requests(
        events_df, "orders", "id", key="n", headers={"origin": "test"}, partition=0
    )
    messages_df = producer.route(
        producer.validate(
            requests_df, create_schema_versions_df(spark, schema_text(("n", "int", 0)))
        )
    )
    sent, rejected = messages_df.orderBy("request_id").collect()
    assert sent[:5] == ("orders", b"5", b'{"id":1,"n":5}', [("origin", b"test")], 0)
    assert (rejected.key, rejected.error) == (b"unknown", "schema_mismatch")


def test_dlq_envelopes_preserve_fields_needed_for_reprocessing(spark, odd_dir):
    def parse_if_json_object(text: str | None):
        try:
            return value if isinstance(value := json.loads(text), dict) else text
        except (TypeError, ValueError):
            return text

    _, failures = run_sql(
        odd_dir,
        f"SELECT request_id, error FROM ({publishing_sql.PUBLISH_EVENTS}) WHERE error > ''",
    )
    requests = {
        row["request_id"]: row for row in read_input_rows(odd_dir, "send_requests")
    }
    dlq_records = publishing.dlq_envelopes(spark, odd_dir).collect()
    assert_rows_equal(
        [(record.request_id, record.error) for record in dlq_records], failures
    )
    for record in dlq_records:
        request = requests[record.request_id]
        expected_fields = {
            "original_topic": request["topic"],
            "original_key": request["msg_key"],
            "error": record.error,
            "timestamp_ms": (request["requested_at"] - datetime(1970, 1, 1))
            // timedelta(milliseconds=1),
        }
        assert json.loads(record.envelope) == expected_fields | {
            "payload": parse_if_json_object(request["payload"])
        }
        assert expected_fields.items() <= record.asDict().items()
        assert record.message_key == (request["msg_key"] or "unknown")


def test_partition_assignment_matches_reference_partitioner(spark, odd_dir, spread_out):
    expected, key_counts = [], Counter()
    requests = read_input_rows(odd_dir, "send_requests", "request_id")
    for request in sorted(
        requests, key=lambda request: (request["requested_at"], request["request_id"])
    ):
        requested_partition = request["partition_no"]
        key = (request["topic"], request["msg_key"])
        if requested_partition not in (None, -1):
            assignment = (
                ("explicit", requested_partition, None)
                if 0 <= requested_partition < 12
                else ("refused", None, None)
            )
        elif request["msg_key"]:
            key_counts[key] += 1
            assignment = (
                "key",
                zlib.crc32(request["msg_key"].encode()) % 12,
                key_counts[key],
            )
        else:
            assignment = "free", None, None
        expected.append((request["request_id"], *assignment))
    assigned_df = publishing.topic_key_partitioning(spark, odd_dir)
    assert_rows_equal(
        assigned_df.select(
            "request_id", "placement", "required_partition", "key_sequence"
        ),
        expected,
    )
    assert assigned_df.filter(
        "placement <> 'free' AND NOT placed_partition <=> required_partition"
    ).isEmpty()
    assert_rows_equal(
        assigned_df.filter("placement = 'free'").select("placed_partition").distinct(),
        zip(range(12)),
    )


def test_partitioned_messages_are_stored_in_send_order(
    spark, sample_dir, new_table, spread_out
):
    requests_df = read_input(spark, sample_dir, "send_requests")
    table = new_table("topic", "placed_partition")
    for segment in producer.write_partitioned_messages(
        table, requests_df, producer.place(requests_df)
    ).segments:
        files = sorted(Path(table.path, segment.folder).glob("*.parquet"))
        timestamps = [
            ts
            for file in files
            for ts in pq.ParquetFile(file).read()["requested_at"].to_pylist()
        ]
        assert timestamps == sorted(timestamps) != []


def test_parked_dead_letter_is_replayed_once_when_valid_under_new_schema(
    spark, tmp_path, new_table
):
    payloads = [{"n": 1, "extra": [0.1, "é"]}, {"n": 2**40}]
    dlq_df = records(
        spark,
        "events.dlq",
        *[{"original_topic": "orders", "payload": p} for p in payloads],
        "junk",
    )
    log = topics.topic_log(spark, f"{tmp_path}/log")
    parked_table = new_table()
    int_schema = schema_text(("n", "int"))
    long_schema = schema_text(("n", "long"))
    for schema_texts, num_replayed in [
        ([int_schema], 1),
        ([int_schema], 1),
        ([int_schema, long_schema], 2),
    ]:
        dead_letters.replay(
            dlq_df, create_schema_versions_df(spark, *schema_texts), log, parked_table
        )
        assert [
            json.loads(row.value) for row in log.read().orderBy("log_offset").collect()
        ] == payloads[:num_replayed]
    assert_rows_equal(
        parked_table.read().select("log_offset", "outcome"),
        [(1, "still_invalid"), (2, "unreadable")],
    )


def test_replay_preserves_raw_payload_text(spark):
    payload = (
        '{ "n": 1, "big": 12345678901234.5678, "huge": 1e999,\n "payload": {"s": "}\\"{%s"}}'
        % ("\\n" * 20_000)
    )
    envelope = (
        '{"payload": {}, "p\\u0061yload": %s, "list": ["payload", {}], "original_topic": "orders"}'
        % payload
    )
    dlq_df = create_input_df(spark, "topic_records", [{"msg_value": envelope.encode()}])
    assert (
        dead_letters.triage_dead_letters(
            dlq_df, create_schema_versions_df(spark, schema_text(("n", "int")))
        )
        .first()
        .payload
        == payload
    )


def test_forward_sends_only_new_messages_and_preserves_per_key_order(
    spark, tmp_path, new_table, spread_out
):
    log = topics.topic_log(spark, f"{tmp_path}/log")
    receipts = new_table()
    output_dirs = []
    schemas_df = create_schema_versions_df(spark, schema_text(("n", "int")))

    def send(messages_df):
        output_dirs.append(tmp_path / f"sent-{len(output_dirs)}")
        messages_df.write.parquet(str(output_dirs[-1]))

    for numbers in (range(40), range(30, 60)):
        requests = [
            {
                "request_id": -n,
                "topic": "orders",
                "msg_key": f"k{n % 5}",
                "payload": json.dumps({"n": n}),
            }
            | {"requested_at": NOON + timedelta(seconds=n)}
            for n in numbers
        ]
        producer.publish(
            log,
            producer.route(
                producer.validate(
                    create_input_df(spark, "send_requests", requests), schemas_df
                )
            ),
        )
        assert producer.forward(log, receipts, send) == producer.forward(
            log, receipts, send
        )
    for output_dir, expected in zip(
        output_dirs, (range(40), range(40, 60)), strict=True
    ):
        values_by_file = [
            [json.loads(v)["n"] for v in pq.read_table(p)["value"].to_pylist()]
            for p in output_dir.glob("*.parquet")
        ]
        for key in range(5):
            sequences = [
                sequence
                for values in values_by_file
                if (sequence := [n for n in values if n % 5 == key])
            ]
            assert sequences == [[n for n in expected if n % 5 == key]]


def test_parse_schemas_keeps_only_valid_flat_record_schemas(spark):
    invalid = [
        "{}",
        '{"fields": {}}',
        '{"fields": [1]}',
        '{"fields": [null]}',
        '{"fields": [{"type": "int"}]}',
        schema_text((1, "int")),
        schema_text(("a", "int"), ("a", "long")),
        schema_text(("a", "bytes")),
        schema_text(("a", ["int", "null"])),
        schema_text(("a", ["null", "int", "long"])),
        schema_text(("a", "int", "1")),
    ]
    schemas_df = create_schema_versions_df(
        spark,
        schema_text(),
        schema_text(("a", "int"), ("A", ["null", "float"], 1)),
        *invalid,
    )
    assert_rows_equal(
        registry.parse_schemas(schemas_df).select("version_no"), [(1,), (2,)]
    )


def test_rejected_schema_never_becomes_latest_version(spark, new_table):
    table = new_table()
    registry.register(
        table,
        create_schema_versions_df(
            spark, schema_text(("n", "long")), schema_text(("n", "int"))
        ),
    )
    assert_rows_equal(
        registry.get_latest_topic_schemas(table.read()).select("topic", "version_no"),
        [("orders", 1)],
    )
    new_schemas_df = create_schema_versions_df(
        spark,
        schema_text(("n", "double")),
        schema_text(("m", ["null", "int"])),
        first_version=3,
    )
    assert_rows_equal(
        registry.register(table, new_schemas_df).drop("subject"),
        [(3, 1, 0, True), (4, 3, 1, False)],
    )
    assert_rows_equal(table.read().select("version_no"), [(1,), (3,)])


def test_upgrade_applies_schema_types_and_defaults(spark, tmp_path, new_table):
    schemas_df = create_schema_versions_df(
        spark,
        schema_text(
            ("n", "long"), ("a.b", ["null", "string"], "usual"), ("x", "float", 1)
        ),
    )
    raw_df = records(
        spark, "orders", {"n": 1}, {"n": 2, "a.b": None, "x": 0.5}, {"n": "3"}
    )
    quarantine = new_table()
    typed_df = (
        upgrade_topics(raw_df, schemas_df, str(tmp_path), quarantine)["orders"]
        .read()
        .drop("_origin")
    )
    assert typed_df.dtypes == [("n", "bigint"), ("a.b", "string"), ("x", "float")]
    assert_rows_equal(typed_df, [(1, "usual", 1.0), (2, None, 0.5)])
    assert_rows_equal(quarantine.read().select("log_offset"), [(2,)])


def test_kafka_rows_are_converted_to_topic_records_schema(spark):
    columns = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_df = create_df(spark, f"{columns}, headers {topics.HEADERS_TYPE}", [])
    assert (
        topics.to_topic_records(kafka_df, 1).dtypes
        == create_input_df(spark, "topic_records", []).dtypes
    )
