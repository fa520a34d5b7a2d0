"""Upgrade each topic's records to its latest schema and write one typed table per topic."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions import payloads, record_schema
from millrace.functions.columns import quoted
from millrace.operators.merge import append_new
from millrace.operators.registry import get_latest_topic_schemas, with_topic_schema
from millrace.session import run_concurrently, new_work_folder
from millrace.sources.topics import OFFSET_KEYS
from millrace.sources.versioned import VersionedTable

ORIGIN = "_origin"
USAGE_SCHEMA = (
    "field_name string, readable bigint, filled_in bigint, null_values bigint"
)


def upgrade_topics(
    records: DataFrame, submissions: DataFrame, folder: str, quarantine: VersionedTable
) -> dict[str, VersionedTable]:
    """Rebuild one typed table per topic in `folder`, applying schema defaults, and return them keyed by topic.

    Each row contains the schema's fields plus `_origin`, a struct with the record's offset keys and the
    names of its missing fields. Records that fail schema validation are written to `quarantine`, and topics
    without a schema are skipped. The input is scanned once regardless of the number of topics.
    """
    spark = records.sparkSession
    records_with_schema = with_topic_schema(records.distinct(), submissions).filter(
        "schema_id IS NOT NULL"
    )
    is_readable = record_schema.conforms_to_schema(
        F.col("members"), F.col("fields")
    ).alias("readable")
    validated = payloads.with_json_fields(records_with_schema, "msg_value").select(
        *records.columns, "schema_id", is_readable
    )
    staging_table = VersionedTable(
        spark,
        new_work_folder(spark, "upgrade"),
        ["schema_id", "readable"],
        optimize_write=False,
    )
    active_schema_ids = {
        int(segment.values["schema_id"])
        for segment in staging_table.append(validated).segments
    }
    staged = staging_table.read()

    # Planning a write requires the table's columns, so collect one schema for each topic that has records.
    fields_expr = "transform(fields, f -> struct(f.name, f.base_type, to_json(f.default) AS default)) AS fields"
    schemas = get_latest_topic_schemas(submissions).filter(
        F.col("schema_id").isin(active_schema_ids)
    )
    schemas = schemas.selectExpr("topic", "schema_id", fields_expr).collect()

    def rebuild_table(schema: Row) -> VersionedTable:
        table = VersionedTable(
            spark,
            f"{folder}/topic-{quote(schema.topic, safe='')}",
            optimize_write=False,
        )
        table.overwrite(
            _parse_typed_records(
                staged.filter(f"readable AND schema_id = {schema.schema_id}"),
                schema.fields,
            )
        )
        return table

    quarantine_invalid = partial(
        append_new,
        quarantine,
        staged.filter("NOT readable").drop("readable"),
        OFFSET_KEYS,
    )
    _, *tables = run_concurrently(
        spark,
        quarantine_invalid,
        *[partial(rebuild_table, schema) for schema in schemas],
    )
    return {schema.topic: table for schema, table in zip(schemas, tables)}


def _parse_typed_records(records: DataFrame, fields: Sequence[Row]) -> DataFrame:
    json_fields = F.col("members")
    field_names = F.lit([field.name for field in fields]).cast("array<string>")
    origin = F.struct(
        *OFFSET_KEYS,
        F.array_except(field_names, F.map_keys(json_fields)).alias("filled_in"),
    )
    columns = [
        F.coalesce(
            json_fields[field.name], F.parse_json(F.lit(field.default).cast("string"))
        )
        .cast(record_schema.SPARK_TYPES[field.base_type])
        .alias(field.name)
        for field in fields
    ]
    return payloads.with_json_fields(records, "msg_value").select(
        *columns, origin.alias(ORIGIN)
    )


def field_usage(typed_df: DataFrame) -> DataFrame:
    """Count rows (`readable`), defaults (`filled_in`) and nulls (`null_values`) per field of an upgraded table."""
    field_stats = [
        F.struct(
            F.lit(name),
            F.count("*"),
            F.count_if(F.array_contains(f"{ORIGIN}.filled_in", name)),
            F.count_if(F.isnull(quoted(name))),
        )
        for name in typed_df.columns
        if name != ORIGIN
    ]
    return typed_df.agg(
        F.array(*field_stats).cast(f"array<struct<{USAGE_SCHEMA}>>").alias("usage")
    ).select(F.inline("usage"))
