"""Dead letter queue (DLQ) operators: wrap failed messages, monitor their volume, and replay them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import first_matching_name, non_empty
from millrace.functions.payloads import (
    JSON_OBJECT_TYPE,
    as_string,
    extract_raw_object,
    with_json_fields,
)
from millrace.functions.record_schema import conforms_to_schema
from millrace.functions.times import truncate_time
from millrace.operators.merge import append_new
from millrace.operators.registry import with_topic_schema
from millrace.session import cached, run_concurrently
from millrace.sources.topics import HEADERS_TYPE
from millrace.sources.versioned import VersionedTable

# The envelope fields, and the fallback key for dead letters whose original message had no key.
ENVELOPE_SCHEMA = "original_topic string, original_key string, payload string, error string, timestamp_ms bigint"
UNKNOWN_KEY = "unknown"
DEAD_LETTER_ADDRESS = ["cluster_id", "partition_no", "log_offset"]


def dead_letter_key(key: Column) -> Column:
    """Return a dead letter's message key: `key`, or `UNKNOWN_KEY` if it is null or empty."""
    return F.coalesce(non_empty(key), F.lit(UNKNOWN_KEY))


def envelope(
    topic: Column,
    key: Column,
    payload: Column,
    is_object: Column,
    error: Column,
    failed_at: Column,
) -> Column:
    """Build a dead letter's JSON envelope. Object payloads are embedded verbatim, all others as strings."""

    def to_json_value(value: Column) -> Column:
        json_array = F.to_json(F.array(value))
        return json_array.substr(F.lit(2), F.length(json_array) - 2)

    return F.format_string(
        '{"original_topic":%s,"original_key":%s,"payload":%s,"error":%s,"timestamp_ms":%s}',
        to_json_value(topic),
        to_json_value(key),
        F.when(is_object, payload).otherwise(to_json_value(payload)),
        to_json_value(error),
        F.unix_millis(failed_at.cast("timestamp")),
    )


def opened(dead_letters: DataFrame) -> DataFrame:
    """Parse each record's envelope into `members` and add `original_topic`, null if it can't be parsed."""
    parsed = with_json_fields(dead_letters, "msg_value")
    return parsed.withColumn(
        "original_topic", as_string(F.col("members")["original_topic"])
    )


def count_hourly_failures(dead_letters: DataFrame, spike_factor: int = 2) -> DataFrame:
    """Count dead letters by topic, error and hour; `alert` flags hours above `spike_factor` times the mean.

    Malformed envelopes are counted under a null topic and error.
    """
    error = as_string(F.col("members")["error"])
    is_well_formed = F.col("original_topic").isNotNull() & error.isNotNull()
    hourly_counts = (
        opened(dead_letters)
        .groupBy(
            F.when(is_well_formed, F.col("original_topic")).alias("original_topic"),
            F.when(is_well_formed, error).alias("error"),
            truncate_time("hour", "appended_at").alias("hour_start"),
        )
        .agg(
            F.count("*").alias("letters"),
            F.count_if(F.col("msg_key") == F.lit(UNKNOWN_KEY.encode())).alias(
                "keyless"
            ),
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
        )
    )
    failure_window = Window.partitionBy("original_topic", "error")
    hour_count = F.count("*").over(failure_window)
    total_failures = F.sum("letters").over(failure_window)
    return hourly_counts.withColumn(
        "alert", F.col("letters") * hour_count > spike_factor * total_failures
    )


def triage_dead_letters(dead_letters: DataFrame, submissions: DataFrame) -> DataFrame:
    """Revalidate dead letters against the current schemas. 'replayed' rows get a `message_key` and `payload`."""
    envelope_fields = F.col("members")
    with_schema = with_topic_schema(
        opened(dead_letters), submissions, topic="original_topic"
    )
    with_schema = with_schema.withColumn(
        "_payload", envelope_fields["payload"].try_cast(JSON_OBJECT_TYPE)
    )
    outcome = first_matching_name(
        {
            "unreadable": F.col("original_topic").isNull(),
            "no_schema": F.col("version_no").isNull(),
            "still_invalid": ~conforms_to_schema(F.col("_payload"), F.col("fields")),
            "replayed": F.lit(True),
        }
    )
    is_replayable = F.col("outcome") == "replayed"
    payload = extract_raw_object(F.col("msg_value").cast("string"), "payload")
    return with_schema.withColumn("outcome", outcome).select(
        *dead_letters.columns,
        "outcome",
        "original_topic",
        F.when(
            is_replayable, non_empty(as_string(envelope_fields["original_key"]))
        ).alias("message_key"),
        F.when(is_replayable, payload).alias("payload"),
    )


def replay(
    dead_letters: DataFrame,
    submissions: DataFrame,
    log: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Republish dead letters that are now valid to their original topics, and quarantine the rest unchanged.

    Both tables store the dead letter's cluster, partition and offset, so reruns are idempotent. A quarantined
    message is still replayed once it conforms to a new schema.
    """
    with cached(triage_dead_letters(dead_letters, submissions)) as triaged:
        messages = triaged.filter("outcome = 'replayed'").select(
            F.col("original_topic").alias("topic"),
            F.col("message_key").cast("binary").alias("key"),
            F.col("payload").cast("binary").alias("value"),
            F.array().cast(HEADERS_TYPE).alias("headers"),
            F.lit(None).cast("int").alias("partition"),
            F.col("appended_at").alias("requested_at"),
            *DEAD_LETTER_ADDRESS,
        )
        rejected = triaged.filter("outcome <> 'replayed'").drop(
            "message_key", "payload"
        )
        run_concurrently(
            dead_letters.sparkSession,
            lambda: append_new(log, messages, DEAD_LETTER_ADDRESS),
            lambda: append_new(quarantine, rejected, DEAD_LETTER_ADDRESS),
        )
