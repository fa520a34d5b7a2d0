"""Tests for strict JSON parsing. The malformed payloads are synthetic."""

from datetime import date, datetime

from pyspark.sql import functions as F

from millrace.domain import retail
from millrace.functions import payloads
from millrace.operators.typed_records import cast_optional_fields
from tests.support import assert_rows_equal, create_df


def parse_payloads(spark, values: list[bytes | None]):
    return payloads.with_json_fields(
        create_df(spark, "msg_value binary", zip(values)), "msg_value"
    )


def test_parses_only_a_single_valid_utf8_json_object(spark):
    valid = [
        b"{}",
        b' \n{"a": 1}\t',
        '{"ü": "😀"}'.encode(),
        b'{"a": {"b": [1, {"b": 1, "b": 2}]}}',
    ]
    invalid = [
        None,
        b"",
        b"null",
        b"[]",
        b"1",
        b'"{}"',
        b'{"a": 1',
        b"{} x",
        b"{}{}",
        b"{},1",
        b"{}]",
        b'{"a": 1,}',
    ]
    invalid += [
        b"{'a': 1}",
        b"{a: 1}",
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": +1}',
        b'{"a": "\xff"}',
        b'{"a": "\n"}',
    ]
    invalid += [b"\xef\xbb\xbf{}", b"{/**/}"]
    result_df = parse_payloads(spark, valid + invalid).selectExpr(
        "msg_value", "members IS NOT NULL"
    )
    assert_rows_equal(result_df, [(value, value in valid) for value in valid + invalid])


def test_accessors_never_coerce(spark):
    cases = {
        '"7"': ("string", "7", None, None, None, None),
        "7": ("number", None, 7, 7, 7.0, None),
        "7.0": ("number", None, None, None, 7.0, None),
        "7e0": ("number", None, None, None, 7.0, None),
        "-2147483648": ("number", None, -(2**31), -(2**31), -(2.0**31), None),
        "2147483648": ("number", None, None, 2**31, 2.0**31, None),
        "9223372036854775808": ("number", None, None, None, 2.0**63, None),
        "1e999": ("number", None, None, None, None, None),
        "true": ("boolean", None, None, None, None, True),
        "null": ("null", None, None, None, None, None),
        "[7]": ("array", None, None, None, None, None),
        "{}": ("object", None, None, None, None, None),
        '1, "A": 2, "a": "last"': ("string", "last", None, None, None, None),
    }
    accessors = [payloads.kind, payloads.as_string, payloads.as_int, payloads.as_long]
    accessors += [payloads.as_double, payloads.as_boolean]
    expected_by_payload = {
        f'{{"a": {json_value}}}': values for json_value, values in cases.items()
    }
    df = parse_payloads(spark, [payload.encode() for payload in expected_by_payload])
    result_df = df.select(
        F.col("msg_value").cast("string"),
        *[accessor(F.col("members")["a"]) for accessor in accessors],
    )
    assert_rows_equal(
        result_df,
        [(payload, *values) for payload, values in expected_by_payload.items()],
    )


def test_as_date_requires_valid_date_in_strict_iso_format(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\\n",
        "2024-02-09T00:00",
        "0000-01-01",
    ]
    df = parse_payloads(spark, [f'{{"a": "{text}"}}'.encode() for text in texts])
    assert_rows_equal(
        df.select(payloads.as_date(F.col("members")["a"])).dropna(),
        [(date(2024, 2, 29),)],
    )


def test_lenient_casts_parse_quoted_numbers_and_report_all_failed_fields(spark):
    cases = {
        b'{"units": " 2 ", "amount": "1e2", "event_time_ms": "1000"}': (
            2,
            100.0,
            datetime(1970, 1, 1, 0, 0, 1),
            None,
        ),
        b'{"units": "2.0", "amount": "NaN", "event_time_ms": -1}': (
            None,
            None,
            None,
            "amount,event_time_ms,units",
        ),
        b'{"units": "\\t2", "amount": 3}': (None, 3.0, None, "units"),
        b'{"units": "02", "amount": "1e999"}': (None, None, None, "amount,units"),
        b'{"units": null}': (None, None, None, None),
        b"[]": (None, None, None, "msg_value"),
    }
    typed_df = cast_optional_fields(
        create_df(spark, "msg_value binary", zip(cases)), retail.MESSAGE_CASTS
    )
    assert_rows_equal(typed_df.drop("msg_value"), cases.values())
