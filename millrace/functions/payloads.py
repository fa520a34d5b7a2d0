"""Strict parsing of JSON payloads with an unknown or untrusted schema.

Each payload is parsed once into a map from field name to variant. The accessors below never coerce:
a quoted number is a string, `1.0` is not an integer, and a type mismatch returns null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import as_column, is_finite

JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Matches a string literal, a bracket or brace, or the text between them.
JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++'
JSON_OBJECT_TYPE = "map<string,variant>"
# Maps the Spark type of a parsed value to its JSON type. The first three letters of each key are unique.
JSON_KINDS = {
    "ARRAY": "array",
    "BIGINT": "number",
    "BOOLEAN": "boolean",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "OBJECT": "object",
    "STRING": "string",
    "VOID": "null",
}


def with_json_fields(
    df: DataFrame, payload: Column | str, output_col: str = "members"
) -> DataFrame:
    """Add a map column of the fields in `payload`; null unless it is valid UTF-8 with exactly one JSON object."""
    text = F.try_validate_utf8(as_column(payload).cast("string"))
    # Spark's parser stops after the first value, so parse `[text, hash of text]` to detect trailing content.
    pair = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]"))
    )
    fully_parsed = F.try_variant_get("_pair", "$[1]", "bigint") == F.xxhash64(
        as_column(payload).cast("string")
    )
    fields = F.when(fully_parsed, F.try_variant_get("_pair", "$[0]", JSON_OBJECT_TYPE))
    return (
        df.withColumn("_pair", pair)
        .withColumn(output_col, prevent_inlining(fields))
        .drop("_pair")
    )


def extract_raw_object(text: Column, field_name: str) -> Column:
    """Return the raw text of the top-level JSON field `field_name`, whose value must be an object.

    Spark's JSON functions would re-serialize the value and round its numbers.
    """

    def scan_token(acc: Column, token: Column) -> Column:
        position = acc.place + 1
        depth = (
            acc.depth
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        matches_name = F.try_parse_json(token).try_cast("string") == field_name
        return F.struct(
            position.alias("place"),
            depth.alias("depth"),
            F.when((depth == 1) & token.startswith('"'), matches_name)
            .otherwise(acc.named)
            .alias("named"),
            F.when(acc.named & (acc.depth == 1) & (depth == 2), position)
            .otherwise(acc.opens)
            .alias("opens"),
            F.when(acc.named & (acc.depth == 2) & (depth == 1), position)
            .otherwise(acc.closes)
            .alias("closes"),
        )

    def slice_object(tokens: Column) -> Column:
        init = F.expr(
            "named_struct('place', 0, 'depth', 0, 'named', false, 'opens', 1, 'closes', 0)"
        )
        return F.aggregate(
            tokens,
            init,
            scan_token,
            lambda acc: F.slice(tokens, acc.opens, acc.closes - acc.opens + 1),
        )

    return F.array_join(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(JSON_TOKEN), 0)), slice_object
        )[0],
        "",
    )


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter that references it.

    Predicate pushdown substitutes projected expressions into filters, unless the projection is nondeterministic.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def kind(value: Column) -> Column:
    """Return the JSON type: 'array', 'boolean', 'null', 'number', 'object' or 'string'; null for an absent field."""
    map_entries = ", ".join(
        f"'{spark_type[:3]}', '{json_type}'"
        for spark_type, json_type in JSON_KINDS.items()
    )
    return F.try_element_at(
        F.expr(f"map({map_entries})"), F.substring(F.schema_of_variant(value), 1, 3)
    )


def is_missing(value: Column) -> Column:
    """Return true if the field is absent or an explicit JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_long(value: Column) -> Column:
    """Return a JSON number as a signed 64-bit integer, or null if it has a fraction or exponent, or overflows."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_int(value: Column) -> Column:
    """Return a JSON number as a signed 32-bit integer, or null if it has a fraction or exponent, or overflows."""
    return as_long(value).try_cast("int")


def as_double(value: Column) -> Column:
    """Return a JSON number as a double, or null if the result is not finite."""
    number = value.try_cast("double")
    return F.when((kind(value) == "number") & is_finite(number), number)


def as_date(value: Column) -> Column:
    """Parse a JSON string as a date; null unless it is a valid date in strict YYYY-MM-DD format."""
    text = as_string(value)
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def unquote_number(value: Column) -> Column:
    """Convert a quoted JSON number to a number, ignoring surrounding spaces. Other values are unchanged."""
    text = F.trim(as_string(value))
    return F.coalesce(F.when(text.rlike(JSON_NUMBER), F.try_parse_json(text)), value)
