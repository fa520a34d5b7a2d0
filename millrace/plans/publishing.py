"""Producer-side jobs: publishing, dead-letter queue (DLQ) handling and the schema registry."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import non_empty
from millrace.operators import dead_letters, producer, registry
from millrace.operators.schema_upgrade import USAGE_SCHEMA, field_usage, upgrade_topics
from millrace.plans.schedule import job, create_table, stored
from millrace.session import (
    checkpoint_dataframe,
    create_local_dataframe,
    new_work_folder,
)
from millrace.sources.inputs import read_input
from millrace.sources.topics import (
    DEAD_LETTER_TOPIC,
    get_distinct_topic_records,
    topic_log,
)


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_input(spark, data_dir, "send_requests")
    return producer.validate(requests, read_input(spark, data_dir, "schema_versions"))


def _publish_and_read(spark: SparkSession, messages: DataFrame) -> DataFrame:
    topics = topic_log(spark, new_work_folder(spark, "topics"))
    producer.publish(topics, messages)
    return topics.read()


@job
def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events that match their topic's latest schema, route the rest to the DLQ, and return each destination.

    Validating first keeps poison messages from reaching consumers. Returns one row per request, regardless of
    retries; `error` holds the first validation failure. Per-topic counts are written to a report table.
    """
    messages = _publish_and_read(
        spark, producer.route(_load_validated_requests(spark, data_dir))
    )
    stored(spark, "publish-report", producer.count_outcomes_by_topic(messages))
    return messages.selectExpr(
        "request_id",
        "coalesce(topic, '') AS destination",
        "string(key) AS message_key",
        "partition AS partition_no",
        "schema_version",
        "size(headers) AS header_count",
        "error",
    )


@job
def publish_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish key-value batches per topic, route individual failures to the DLQ, and count the outcomes.

    Headers and requested partitions are ignored, and a missing value is sent as an empty object. Returns one
    row per requested topic.
    """
    requests = producer.as_batch_messages(read_input(spark, data_dir, "send_requests"))
    validated = producer.validate(
        requests, read_input(spark, data_dir, "schema_versions")
    )
    return producer.count_outcomes_by_topic(
        _publish_and_read(spark, producer.route(validated))
    )


@job
def topic_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise valid events as Avro in the schema registry wire format.

    Returns one row per request that matches its topic's latest schema. The value is prefixed with the schema ID
    so consumers can look up the writer schema. Missing fields use their defaults.
    """
    valid_requests = _load_validated_requests(spark, data_dir).filter(
        producer.SCHEMA_VALID_CONDITION
    )
    key_bytes = non_empty("msg_key").cast("binary").alias("key_bytes")
    return valid_requests.select(
        "request_id",
        "topic",
        "schema_id",
        key_bytes,
        producer.avro_value().alias("value_bytes"),
    )


@job
def topic_key_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign outgoing messages to topic partitions, keeping each key in one partition and in order.

    Returns one row per request. An explicit partition takes precedence over the key's CRC-32 hash; keyless
    messages are assigned round-robin. The messages are stored by topic and partition.
    """
    requests = read_input(spark, data_dir, "send_requests")
    assignments = checkpoint_dataframe(producer.place(requests))
    producer.write_partitioned_messages(
        create_table(spark, "placed-messages", "topic", "placed_partition"),
        requests,
        assignments,
    )
    return assignments


@job
def dlq_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each failed request in an envelope, publish it to the DLQ, and read the envelopes back.

    Returns one row per failed request. The envelope holds everything needed for replay: topic, key, payload,
    error and timestamp.
    """
    requests = read_input(spark, data_dir, "send_requests")
    schemas = read_input(spark, data_dir, "schema_versions")
    dlq_records = _publish_and_read(
        spark, producer.build_dead_letters(requests, schemas)
    )
    decoded = dlq_records.selectExpr(
        "request_id", "string(key) AS message_key", "string(value) AS envelope"
    )
    parsed = decoded.withColumn(
        "letter", F.from_json("envelope", dead_letters.ENVELOPE_SCHEMA)
    )
    return parsed.select("request_id", "message_key", "letter.*", "envelope").drop(
        "payload"
    )


@job
def dlq_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count DLQ records by topic, error and hour, and write spikes to an alert table.

    A spike is an hourly count more than twice the mean across the hours in which that failure occurred.
    Unparseable records are counted under a null topic and error.
    """
    dlq_records = get_distinct_topic_records(
        read_input(spark, data_dir, "topic_records"), DEAD_LETTER_TOPIC
    )
    hourly_failures = checkpoint_dataframe(
        dead_letters.count_hourly_failures(dlq_records)
    )
    stored(spark, "dead-letter-alerts", hourly_failures.filter("alert"))
    return hourly_failures


@job
def dlq_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish DLQ records that match the current schemas and write the rest to a parking-lot table.

    Many records fail only because a schema lagged behind its producers. Returns one row per record with its
    outcome: 'replayed', 'still_invalid', 'no_schema' or 'unreadable'.
    """
    dlq_records = get_distinct_topic_records(
        read_input(spark, data_dir, "topic_records"), DEAD_LETTER_TOPIC
    )
    topics = topic_log(spark, new_work_folder(spark, "topics"))
    parked_table = create_table(spark, "parked-letters")
    dead_letters.replay(
        dlq_records,
        read_input(spark, data_dir, "schema_versions"),
        topics,
        parked_table,
    )
    id_columns = dead_letters.DEAD_LETTER_ADDRESS
    replayed = topics.read().selectExpr(
        *id_columns,
        "'replayed' AS outcome",
        "coalesce(topic, '') AS original_topic",
        "string(key) AS message_key",
    )
    return replayed.unionByName(
        parked_table.read().select(*id_columns, "outcome", "original_topic"),
        allowMissingColumns=True,
    )


@job
def schema_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of each topic's latest schema.

    The latest schema is the highest parseable version of the subject `<topic>-value`, regardless of submission
    time. Returns one row per topic and field.
    """
    return registry.get_latest_schema_fields(
        read_input(spark, data_dir, "schema_versions")
    )


@job
def schema_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field changes between consecutive schema versions, flagging those that break backward compatibility.

    Returns one row per version and added, removed or retyped field. Adding a field without a default, changing
    a type without a valid promotion and making a nullable field non-nullable are breaking changes.
    """
    return registry.diff_schema_versions(read_input(spark, data_dir, "schema_versions"))


@job
def schema_registration_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register schemas in order, rejecting any that aren't backward compatible with the last accepted version.

    Consumers on a new schema must still be able to read existing records. Returns one row per submission, with
    the version it was checked against and the number of incompatible fields.
    """
    return registry.register(
        create_table(spark, "schema-registry"),
        read_input(spark, data_dir, "schema_versions"),
    )


@job
def schema_upgrade_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each topic into a typed table using its latest schema and report field usage.

    Returns one row per topic and field, with the number of readable records and how many had the field missing
    or null. This shows which producers are still on an old schema.
    """
    records = read_input(spark, data_dir, "topic_records")
    schemas = read_input(spark, data_dir, "schema_versions")
    quarantine = create_table(spark, "unreadable-records")
    tables = upgrade_topics(
        records, schemas, new_work_folder(spark, "typed-topics"), quarantine
    )

    empty_stats = create_local_dataframe(spark, [], f"{USAGE_SCHEMA}, topic string")
    usage_stats = [
        field_usage(table.read()).withColumn("topic", F.lit(topic))
        for topic, table in tables.items()
    ]
    unreadable_counts = (
        quarantine.read().groupBy("topic").agg(F.count("*").alias("unreadable"))
    )
    return (
        reduce(DataFrame.union, usage_stats, empty_stats)
        .join(registry.get_latest_topic_schemas(schemas), "topic")
        .join(unreadable_counts, "topic", "left")
        .select(
            "topic",
            "field_name",
            "version_no",
            "readable",
            "unreadable",
            "filled_in",
            "null_values",
        )
        .fillna(0, "unreadable")
    )
