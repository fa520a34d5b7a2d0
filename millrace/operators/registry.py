"""Schema registry backed by a table of submissions: schema lookup, version diffs and compatibility checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import record_schema
from millrace.functions.columns import first_matching_name
from millrace.functions.payloads import prevent_inlining, with_json_fields
from millrace.operators.dedup import latest_per_key
from millrace.operators.merge import append_new
from millrace.session import broadcast_if_small
from millrace.sources.versioned import VersionedTable

# A topic's payload schema is registered under the subject `<topic>-value`.
VALUE_SUFFIX = "-value"
SUBMISSION_KEYS = ["subject", "version_no"]


def parse_schemas(submissions: DataFrame) -> DataFrame:
    """Parse each submission's schema text into `fields`, dropping any that isn't a valid flat record schema."""
    parsed = with_json_fields(submissions, "schema_text")
    parsed = parsed.withColumn(
        "fields", prevent_inlining(record_schema.parse_schema_fields(F.col("members")))
    )
    return parsed.filter(record_schema.is_valid_schema(F.col("fields"))).drop("members")


def get_latest_topic_schemas(submissions: DataFrame) -> DataFrame:
    """Return the `version_no`, `schema_id`, `schema_text` and `fields` of the latest schema for each `topic`."""
    topic = F.left("subject", F.length("subject") - len(VALUE_SUFFIX)).alias("topic")
    schemas = parse_schemas(submissions.filter(F.col("subject").endswith(VALUE_SUFFIX)))
    latest = latest_per_key(schemas, ["subject"], ["version_no"])
    return latest.select(topic, "version_no", "schema_id", "schema_text", "fields")


def with_topic_schema(
    df: DataFrame, submissions: DataFrame, topic: str = "topic"
) -> DataFrame:
    """Join each row to its topic's latest schema. The schema columns are null if the topic has none."""
    schemas = broadcast_if_small(
        get_latest_topic_schemas(submissions).withColumnRenamed("topic", topic)
    )
    return df.join(schemas, topic, "left")


def get_latest_schema_fields(submissions: DataFrame) -> DataFrame:
    """Return one row per field in each topic's latest schema."""
    fields = get_latest_topic_schemas(submissions).select(
        "*", F.posexplode("fields").alias("index", "field")
    )
    return fields.selectExpr(
        "topic",
        "field.name AS field_name",
        "version_no",
        "schema_id",
        "index + 1 AS field_no",
        "field.base_type",
        "field.nullable AS is_nullable",
        "field.has_default",
    )


def diff_schema_versions(submissions: DataFrame) -> DataFrame:
    """List the fields each version adds, removes or retypes, and flag backward-incompatible changes."""
    version_window = Window.partitionBy("subject").orderBy("version_no")
    version_pairs = parse_schemas(submissions).select(
        *SUBMISSION_KEYS,
        "fields",
        F.lag("version_no").over(version_window).alias("previous_version"),
        F.lag("fields").over(version_window).alias("previous_fields"),
    )
    exploded = version_pairs.withColumn(
        "field_name", F.explode(F.array_union("fields.name", "previous_fields.name"))
    )
    field_pairs = exploded.withColumns(
        {
            "old": record_schema.find_field(
                F.col("previous_fields"), F.col("field_name")
            ),
            "new": record_schema.find_field(F.col("fields"), F.col("field_name")),
        }
    )
    old, new = F.col("old"), F.col("new")
    old_type = record_schema.type_label(old)
    new_type = record_schema.type_label(new)
    difference = first_matching_name(
        {
            "added": old.isNull(),
            "removed": new.isNull(),
            "retyped": old_type != new_type,
        }
    )
    return field_pairs.select(
        *SUBMISSION_KEYS,
        "field_name",
        "previous_version",
        difference.alias("difference"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
        record_schema.breaks_backward_compatibility(old, new).alias("breaking"),
    ).dropna(subset="difference")


def check_compatibility(submissions: DataFrame) -> DataFrame:
    """Check each subject's versions in order, accepting those backward compatible with the last accepted one.

    Each result depends on the previous ones, so a subject's history is collected into one array and folded.
    The array's size is the number of schema versions, which doesn't grow with message volume.
    """
    versions = F.collect_list(F.struct("version_no", "fields"))
    sorted_versions = F.array_sort(
        versions,
        lambda a, b: F.when(a["version_no"] < b["version_no"], -1).otherwise(1),
    )
    histories = (
        parse_schemas(submissions)
        .groupBy("subject")
        .agg(sorted_versions.alias("history"))
    )

    def build_state(accepted: Column, results: Column) -> Column:
        return F.struct(accepted.alias("accepted"), results.alias("verdicts"))

    def check_version(acc: Column, candidate: Column) -> Column:
        def is_breaking(field: Column) -> Column:
            old = record_schema.find_field(acc["accepted"]["fields"], field["name"])
            return acc[
                "accepted"
            ].isNotNull() & record_schema.breaks_backward_compatibility(old, field)

        violations = F.size(F.filter(candidate["fields"], is_breaking))
        result = F.struct(
            candidate["version_no"].alias("version_no"),
            acc["accepted"]["version_no"].alias("checked_against"),
            violations.alias("violations"),
        )
        accepted = F.when(violations == 0, candidate).otherwise(acc["accepted"])
        return build_state(accepted, F.array_append(acc["verdicts"], result))

    null_schema = F.lit(None).cast(histories.schema["history"].dataType.elementType)
    empty_results = F.array().cast(
        "array<struct<version_no:int,checked_against:int,violations:int>>"
    )
    results = F.aggregate(
        "history", build_state(null_schema, empty_results), check_version
    )["verdicts"]
    return histories.select("subject", F.inline(results)).withColumn(
        "accepted", F.col("violations") == 0
    )


def register(registry: VersionedTable, submissions: DataFrame) -> DataFrame:
    """Append compatible submissions to the registry table and return the compatibility results, including rejections.

    Checks start from each subject's latest registered version; submissions with a lower version are skipped.
    """
    candidates = submissions
    if registry.exists():
        latest = latest_per_key(registry.read(), ["subject"], ["version_no"])
        joined = submissions.join(
            latest.selectExpr("subject", "version_no AS _latest"), "subject", "left"
        )
        candidates = (
            joined.filter("_latest IS NULL OR version_no > _latest")
            .drop("_latest")
            .unionByName(latest)
        )
    results = check_compatibility(candidates)
    append_new(
        registry,
        candidates.join(results.filter("accepted"), SUBMISSION_KEYS, "semi"),
        SUBMISSION_KEYS,
    )
    return results.join(submissions, SUBMISSION_KEYS, "semi")
