"""Producer that validates outgoing events against the schema registry, then publishes or dead-letters them.

Requests use the schema returned by `build_send_requests`. Retried requests are deduplicated and sent once.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import avro
from millrace.functions.columns import first_matching_name, non_empty, safe_divide
from millrace.functions.payloads import prevent_inlining, with_json_fields
from millrace.functions.record_schema import conforms_to_schema
from millrace.functions.times import timestamp_literal, utc_now
from millrace.operators import dead_letters
from millrace.operators.dedup import latest_per_key
from millrace.operators.incremental import read_pending_changes
from millrace.operators.medallion import auto_compacted
from millrace.operators.merge import append_new
from millrace.operators.ordered import with_preceding_aggregates
from millrace.operators.registry import with_topic_schema
from millrace.sources.commits import Commit
from millrace.sources.topics import (
    DEAD_LETTER_TOPIC,
    HEADERS_TYPE,
    MESSAGE_COLUMNS,
    DEFAULT_NUM_PARTITIONS,
    partition_for_key,
)
from millrace.sources.versioned import CHANGE_TYPE, VersionedTable

# Sentinel partition number that lets the producer choose the partition.
ANY_PARTITION = -1
SCHEMA_VALID_CONDITION = "error IS NULL OR error = 'bad_partition'"


def build_send_requests(
    events: DataFrame,
    topic: str,
    event_id_col: str,
    key: str | None = None,
    headers: Mapping[str, str] | None = None,
    partition: int | None = None,
) -> DataFrame:
    """Build a send request to `topic` for each row of `events`, serializing all columns as a JSON object.

    `event_id_col` must be unique across the topic log, because it is used to deduplicate retries.
    """
    header_structs = [
        F.struct(F.lit(name), F.lit(value)) for name, value in (headers or {}).items()
    ]
    return events.select(
        F.col(event_id_col).cast("bigint").alias("request_id"),
        F.lit(topic).alias("topic"),
        (F.col(key) if key else F.lit(None)).cast("string").alias("msg_key"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("payload"),
        F.array(*header_structs)
        .cast("array<struct<key:string,value:string>>")
        .alias("headers"),
        F.lit(partition).cast("int").alias("partition_no"),
        timestamp_literal(utc_now()).alias("requested_at"),
    )


def validate(
    requests: DataFrame,
    submissions: DataFrame,
    num_partitions: int = DEFAULT_NUM_PARTITIONS,
) -> DataFrame:
    """Deduplicate requests and add the topic schema, parsed payload (`members`) and first `error`, if any."""
    return _with_validation_error(requests.distinct(), submissions, num_partitions)


def build_dead_letters(
    requests: DataFrame,
    submissions: DataFrame,
    num_partitions: int = DEFAULT_NUM_PARTITIONS,
) -> DataFrame:
    """Build a dead letter for each invalid request. Only these rows are shuffled to deduplicate retries."""
    return route(
        _with_validation_error(requests, submissions, num_partitions).filter(
            "error IS NOT NULL"
        )
    ).distinct()


def _with_validation_error(
    requests: DataFrame, submissions: DataFrame, num_partitions: int
) -> DataFrame:
    parsed = with_json_fields(with_topic_schema(requests, submissions), "payload")
    error = first_matching_name(
        {
            "no_schema": F.col("version_no").isNull(),
            "malformed": F.col("members").isNull(),
            "schema_mismatch": ~conforms_to_schema(F.col("members"), F.col("fields")),
            "bad_partition": ~F.col("partition_no").between(
                ANY_PARTITION, num_partitions - 1
            ),
        }
    )
    return parsed.withColumn("error", prevent_inlining(error))


def as_batch_messages(requests: DataFrame) -> DataFrame:
    """Clear headers and explicit partitions for a batch send, and default null payloads to an empty object."""
    return requests.withColumns(
        {
            "payload": F.coalesce("payload", F.lit("{}")),
            "headers": F.lit(None).cast(HEADERS_TYPE),
            "partition_no": F.lit(None).cast("int"),
        }
    )


def json_value() -> Column:
    """Encode a validated request's payload as UTF-8 bytes."""
    return F.col("payload").cast("binary")


def avro_value() -> Column:
    """Encode a validated request's payload in the registry's Avro wire format; null if it fails schema validation."""
    return F.when(
        F.expr(SCHEMA_VALID_CONDITION),
        avro.encode_parsed_payload(
            "schema_id", F.col("fields"), F.col("members"), "payload"
        ),
    )


def route(
    validated: DataFrame,
    value: Column | None = None,
    dead_letter_topic: str = DEAD_LETTER_TOPIC,
) -> DataFrame:
    """Convert each validated request into exactly one message, for its requested topic or the dead-letter topic."""
    is_valid = F.col("error").isNull()
    envelope = dead_letters.envelope(
        topic=F.col("topic"),
        key=F.col("msg_key"),
        payload=F.col("payload"),
        is_object=F.col("members").isNotNull(),
        error=F.col("error"),
        failed_at=F.col("requested_at"),
    )
    key = F.when(is_valid, non_empty("msg_key")).otherwise(
        dead_letters.dead_letter_key(F.col("msg_key"))
    )
    headers = F.coalesce(
        F.when(is_valid, F.col("headers").cast(HEADERS_TYPE)),
        F.array().cast(HEADERS_TYPE),
    )
    return validated.select(
        F.when(is_valid, F.col("topic")).otherwise(dead_letter_topic).alias("topic"),
        key.cast("binary").alias("key"),
        F.when(is_valid, json_value() if value is None else value)
        .otherwise(envelope.cast("binary"))
        .alias("value"),
        headers.alias("headers"),
        F.when(
            is_valid & (F.col("partition_no") != ANY_PARTITION), F.col("partition_no")
        ).alias("partition"),
        "request_id",
        "requested_at",
        F.col("topic").alias("requested_topic"),
        F.col("version_no").alias("schema_version"),
        "error",
    )


def publish(topic_log: VersionedTable, messages: DataFrame) -> Commit:
    """Append routed messages and dead letters to a topic log in one commit, skipping existing request IDs."""
    return auto_compacted(topic_log, append_new(topic_log, messages, ["request_id"]))


def forward(
    topic_log: VersionedTable,
    receipts: VersionedTable,
    send: Callable[[DataFrame], object],
) -> Commit:
    """Call `send` with the messages appended since the last call, and record per-topic counts in `receipts`.

    For example, `send` could be `lambda messages: to_kafka(messages, servers).save()`. To preserve per-key ordering,
    each key's messages go to one task, sorted by version and request time; keyless messages are distributed evenly.
    Delivery is at-least-once: a failure between sending and writing the receipts causes a resend.
    """
    changes, stamp = read_pending_changes(topic_log, receipts)
    if receipts.has_applied(stamp):
        return receipts.resolve()
    inserts = changes.filter(F.col(CHANGE_TYPE) == "insert")
    sort_columns = [
        c
        for c in ("_commit_version", "requested_at", "request_id", "log_offset")
        if c in inserts.columns
    ]
    salt = F.when(F.isnull("key"), F.xxhash64(*sort_columns))
    send(
        inserts.repartition("topic", "key", salt)
        .sortWithinPartitions(*sort_columns)
        .select(*MESSAGE_COLUMNS)
    )
    counts = inserts.groupBy(F.col("_commit_version").alias("version"), "topic").agg(
        F.count("*").alias("messages")
    )
    return receipts.append(counts, stamp.labelled("forward"))


def count_outcomes_by_topic(messages: DataFrame) -> DataFrame:
    """Count sent and dead-lettered messages per requested topic."""
    is_sent = F.col("error").isNull()
    return messages.groupBy(F.col("requested_topic").alias("topic")).agg(
        F.count_if(is_sent).alias("messages_sent"),
        F.count_if(~is_sent).alias("messages_failed"),
        F.count_if(is_sent & F.col("key").isNull()).alias("keyless_sent"),
        safe_divide(F.count_if(is_sent), F.count("*")).alias("success_rate"),
    )


def place(
    requests: DataFrame, num_partitions: int = DEFAULT_NUM_PARTITIONS
) -> DataFrame:
    """Assign each request a partition: the explicit one if given, otherwise by key hash, otherwise round-robin.

    `placement` holds the strategy used, or 'refused' if the requested partition doesn't exist. `key_sequence`
    numbers the key-partitioned messages within each topic and key, in request order.
    """
    requested = F.col("partition_no")
    placement = first_matching_name(
        {
            "refused": ~requested.between(ANY_PARTITION, num_partitions - 1),
            "explicit": requested != ANY_PARTITION,
            "key": non_empty("msg_key").isNotNull(),
            "free": F.lit(True),
        }
    )
    is_keyed = F.col("placement") == "key"
    classified = requests.select(
        "request_id", "topic", "msg_key", "partition_no", "requested_at"
    ).distinct()
    classified = classified.withColumn("placement", placement).withColumn(
        "msg_key", F.when(is_keyed, F.col("msg_key"))
    )
    numbered = with_preceding_aggregates(
        classified,
        ["topic", "placement", "msg_key"],
        ["requested_at", "request_id"],
        sums={"ahead": F.lit(1)},
    )
    required = F.when(is_keyed, partition_for_key("msg_key", num_partitions)).when(
        F.col("placement") == "explicit", requested
    )
    round_robin = F.when(
        F.col("placement") == "free", (F.col("ahead") % num_partitions).cast("int")
    )
    return numbered.select(
        "request_id",
        "topic",
        "placement",
        required.alias("required_partition"),
        F.coalesce(required, round_robin).alias("placed_partition"),
        F.when(is_keyed, F.col("ahead") + 1).alias("key_sequence"),
    )


def write_partitioned_messages(
    table: VersionedTable, requests: DataFrame, assignments: DataFrame
) -> Commit:
    """Write assigned messages so that reading each partition's files in filename order gives the send order."""
    assigned = assignments.dropna(subset="placed_partition").select(
        "request_id", "placed_partition", "key_sequence"
    )
    deduplicated = latest_per_key(requests, ["request_id"], ["requested_at"])
    messages = deduplicated.drop("partition_no").join(assigned, "request_id")
    sort_columns = ["topic", "placed_partition", "requested_at", "request_id"]
    return table.overwrite(
        messages.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        layout="send order",
    )
