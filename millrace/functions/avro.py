"""Encoder for the schema registry wire format: a zero magic byte, the schema ID, then the Avro binary record.

Spark's `to_avro` requires an extra JAR and a fixed schema. These expressions read the schema from each row, so
messages from all topics are encoded in one pass. Bytes are assembled as hex strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import as_column
from millrace.functions.payloads import JSON_OBJECT_TYPE, is_missing
from millrace.functions.record_schema import parse_schema_fields

# A nullable value is prefixed with its encoded branch index in the union `["null", base type]`.
NULL_BRANCH, VALUE_BRANCH = "00", "02"


def encode_wire_format(
    schema_id: Column | str, schema_text: Column | str, payload: Column | str
) -> Column:
    """Encode a JSON payload that conforms to its schema. Return null for a null payload."""
    parsed_schema, parsed_payload = (
        F.try_parse_json(text).try_cast(JSON_OBJECT_TYPE)
        for text in (schema_text, payload)
    )
    return encode_parsed_payload(
        schema_id, parse_schema_fields(parsed_schema), parsed_payload, payload
    )


def encode_parsed_payload(
    schema_id: Column | str,
    fields: Column,
    parsed_payload: Column,
    payload: Column | str,
) -> Column:
    """Encode like `encode_wire_format`, using a pre-parsed schema and payload. Return null if `parsed_payload` is null."""

    def encode_field(field: Column) -> Column:
        value = F.coalesce(parsed_payload[field["name"]], field["default"])
        base_type = field["base_type"]
        # Parsing drops the sign of negative zero, so re-read the raw JSON for zero values only.
        raw_value = F.from_json(payload, "map<string,string>")[field["name"]]
        is_negative_zero = (value.try_cast("double") == 0) & raw_value.startswith("-0.")
        text = value.try_cast("string")
        encoded_value = (
            F.when(
                base_type == "string",
                F.concat(
                    _encode_varint(F.octet_length(text).cast("bigint")), F.hex(text)
                ),
            )
            .when(
                base_type == "boolean",
                F.when(value.try_cast("boolean"), "01").otherwise("00"),
            )
            .when(
                base_type == "float",
                _encode_little_endian(
                    _ieee754_bits(value, is_negative_zero, "Float", "floatToIntBits"), 4
                ),
            )
            .when(
                base_type == "double",
                _encode_little_endian(
                    _ieee754_bits(
                        value, is_negative_zero, "Double", "doubleToLongBits"
                    ),
                    8,
                ),
            )
            .otherwise(_encode_varint(value.try_cast("bigint")))
        )
        union_prefix = F.when(field["nullable"], VALUE_BRANCH).otherwise("")
        return F.when(is_missing(value), NULL_BRANCH).otherwise(
            F.concat(union_prefix, encoded_value)
        )

    header = F.lpad(F.hex(as_column(schema_id).bitwiseAND(0xFFFFFFFF)), 10, "0")
    return F.when(
        parsed_payload.isNotNull(),
        F.unhex(F.concat(header, F.array_join(F.transform(fields, encode_field), ""))),
    )


def _encode_varint(number: Column) -> Column:
    """Encode a zigzag varint: seven bits per byte, least significant first, with the high bit marking continuation."""

    def to_hex(zigzag: Column) -> Column:
        def encode_byte(shift: Column) -> Column:
            remaining = F.call_function("shiftrightunsigned", zigzag, shift)
            return _low_byte_hex(
                F.when(remaining.between(0, 0x7F), remaining).otherwise(
                    remaining.bitwiseOR(0x80)
                )
            )

        return F.array_join(
            F.transform(
                F.sequence(F.lit(0), F.length(F.bin(zigzag)) - 1, F.lit(7)), encode_byte
            ),
            "",
        )

    return F.transform(
        F.array(F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))), to_hex
    )[0]


def _ieee754_bits(
    value: Column, is_negative_zero: Column, java_type: str, method: str
) -> Column:
    """Return the IEEE 754 bits of the nearest float or double. Calls Java because Spark SQL has no equivalent."""
    number = value.try_cast(java_type.lower())
    signed_number = F.when(is_negative_zero, -F.abs(number)).otherwise(
        F.coalesce(number, F.lit(0).cast(java_type.lower()))
    )
    return F.java_method(
        F.lit(f"java.lang.{java_type}"), F.lit(method), signed_number
    ).cast("bigint")


def _encode_little_endian(number: Column, num_bytes: int) -> Column:
    def to_hex(bits: Column) -> Column:
        return F.concat(
            *[
                _low_byte_hex(F.shiftright(bits, 8 * byte_index))
                for byte_index in range(num_bytes)
            ]
        )

    return F.transform(F.array(number), to_hex)[0]


def _low_byte_hex(number: Column) -> Column:
    return F.lpad(F.hex(number.bitwiseAND(0xFF)), 2, "0")
