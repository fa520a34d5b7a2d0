"""Parse raw JSON records into typed rows. Rows with invalid values are flagged instead of failing the job."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import payloads
from millrace.functions.columns import first_matching_name, all_matching_names
from millrace.functions.times import from_micros
from millrace.sources.topics import RAW_COLUMNS

# 2100-01-01 in epoch milliseconds. Larger values are assumed to be in a different unit.
MAX_EPOCH_MILLIS = 4_102_444_800_000

FieldParser = Callable[[Column], Column]


def as_epoch_millis(value: Column) -> Column:
    """Parse integer epoch milliseconds as a timestamp."""
    millis = payloads.as_long(value)
    return F.when(millis.between(0, MAX_EPOCH_MILLIS), from_micros(millis * 1000))


def with_constraint(parser: FieldParser, condition: FieldParser) -> FieldParser:
    """Wrap `parser` to return null when the parsed value fails `condition`."""
    return lambda value: F.when(condition(parser(value)), parser(value))


def allow_quoted_numbers(parser: FieldParser) -> FieldParser:
    """Wrap `parser` to accept numeric strings as numbers."""
    return lambda value: parser(payloads.unquote_number(value))


def parse_required_fields(
    records: DataFrame, parsers: Mapping[str, FieldParser]
) -> DataFrame:
    """Add one column per required field of `msg_value`, plus a `reason` column with the first validation error."""
    json_fields = F.col("members")
    extracted_df = payloads.with_json_fields(records, "msg_value").withColumns(
        {name: json_fields[name] for name in parsers}
    )
    typed_df = extracted_df.withColumns(
        {name: parser(F.col(name)) for name, parser in parsers.items()}
    )
    error_conditions = {"not_a_json_object": json_fields.isNull()} | {
        f"bad_{name}": F.isnull(name) for name in parsers
    }
    return typed_df.withColumn(
        "reason", payloads.prevent_inlining(first_matching_name(error_conditions))
    ).drop("members")


def parse_records(records: DataFrame, parsers: Mapping[str, FieldParser]) -> DataFrame:
    """Apply `parse_required_fields`, then null out the raw columns of valid records (those with no `reason`)."""
    raw_column_exprs = {
        name: F.expr(f"if(reason IS NULL, NULL, {name})")
        for name in RAW_COLUMNS
        if name in records.columns
    }
    return parse_required_fields(records, parsers).withColumns(raw_column_exprs)


@dataclass(frozen=True)
class FieldCast:
    """Mapping from the payload field `member` to the output `column`, parsed with `read`."""

    column: str
    member: str
    read: FieldParser


def cast_optional_fields(records: DataFrame, casts: list[FieldCast]) -> DataFrame:
    """Cast optional fields of `msg_value`, accepting numeric strings as numbers.

    Values that cannot be cast become null, and their field names are listed in `failed_fields`.
    """
    json_fields = F.col("members")
    parsed_df = payloads.with_json_fields(records, "msg_value")
    unquoted_df = parsed_df.withColumns(
        {c.column: payloads.unquote_number(json_fields[c.member]) for c in casts}
    )
    typed_df = unquoted_df.withColumns(
        {c.column: c.read(F.col(c.column)) for c in casts}
    )
    error_conditions = {
        c.member: ~payloads.is_missing(json_fields[c.member]) & F.col(c.column).isNull()
        for c in casts
    }
    failed_fields = F.when(json_fields.isNull(), "msg_value").otherwise(
        all_matching_names(dict(sorted(error_conditions.items())))
    )
    return typed_df.withColumn("failed_fields", failed_fields).drop("members")
