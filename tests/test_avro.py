import json
import struct

import pytest

from millrace.functions.avro import encode_wire_format
from millrace.plans import publishing, publishing_sql
from tests.odd_tables import schema_text
from tests.support import create_df, read_input_rows, run_sql

# Each case is (field declaration, JSON value or None if the field is absent, expected bytes per the Avro spec).
ENCODINGS = [
    (("int",), "0", b"\x00"),
    (("int",), "-64", b"\x7f"),
    (("int",), "64", b"\x80\x01"),
    (("long",), str(-(2**63)), b"\xff" * 9 + b"\x01"),
    (("long",), str(2**63 - 1), b"\xfe" + b"\xff" * 8 + b"\x01"),
    (("string",), '"\\u00e9"', b"\x04\xc3\xa9"),
    (("string",), '""', b"\x00"),
    (("boolean",), "true", b"\x01"),
    (("boolean", True), "false", b"\x00"),
    (("double",), "-0.0", struct.pack("<d", -0.0)),
    (("double",), "3", struct.pack("<d", 3)),
    (("double", 0.1), None, struct.pack("<d", 0.1)),
    (("float",), "0.1", struct.pack("<f", 0.1)),
    (("float",), "16777217", struct.pack("<f", 16777216)),
    (("float",), "16777217.0000000001", struct.pack("<f", 16777218)),
    (("float",), "-1e39", struct.pack("<f", float("-inf"))),
    ((["null", "int"],), None, b"\x00"),
    ((["null", "int"], 1), None, b"\x02\x02"),
    ((["null", "int"], 1), "null", b"\x00"),
]


def test_encoding_matches_avro_spec(spark):
    rows = [
        (
            2**32 + 258,
            schema_text(("a", *declaration)),
            f'{{"other": [], "a": {json_value}}}' if json_value else "{}",
        )
        for declaration, json_value, _ in ENCODINGS
    ]
    requests_df = create_df(
        spark, "id bigint, schema string, payload string", [*rows, (None, None, None)]
    )
    encoded = [
        value
        for (value,) in requests_df.select(
            encode_wire_format("id", "schema", "payload")
        ).collect()
    ]
    assert encoded == [
        *[b"\x00\x00\x00\x01\x02" + expected for *_, expected in ENCODINGS],
        None,
    ]


def test_conforming_requests_round_trip_through_avro_library(spark, odd_dir):
    avro = spark._jvm.org.apache.avro
    requests = {
        row["request_id"]: row for row in read_input_rows(odd_dir, "send_requests")
    }
    schemas = {
        row["schema_id"]: row["schema_text"]
        for row in read_input_rows(odd_dir, "schema_versions")
    }
    messages = publishing.topic_avro_encode(spark, odd_dir).collect()
    conforming_sql = f"SELECT request_id FROM ({publishing_sql.PUBLISH_EVENTS}) WHERE error IS NULL OR error LIKE 'bad%'"
    assert (
        sorted((message.request_id,) for message in messages)
        == sorted(run_sql(odd_dir, conforming_sql)[1])
        != []
    )

    for message in messages:
        request, schema_json = requests[message.request_id], schemas[message.schema_id]
        decoder = avro.io.DecoderFactory.get().binaryDecoder(
            bytes(message.value_bytes[5:]), None
        )
        record = avro.generic.GenericDatumReader(
            avro.Schema.Parser().parse(schema_json)
        ).read(None, decoder)
        payload = json.loads(request["payload"])
        expected = {
            f["name"]: payload.get(f["name"], f.get("default"))
            for f in json.loads(schema_json)["fields"]
        }
        assert (
            json.loads(record.toString()) == pytest.approx(expected) and decoder.isEnd()
        )
        assert message.key_bytes == ((request["msg_key"] or "").encode() or None)
