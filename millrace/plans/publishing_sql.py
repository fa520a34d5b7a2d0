"""DuckDB SQL reference queries for the `publishing` jobs."""

from millrace.plans.shared_sql import (
    RECORDS,
    SCHEMAS,
    TOPIC_SCHEMAS,
    conforms_to_schema,
    json_object,
    string_field,
)

_VALIDATED_REQUESTS = f"""(
    SELECT *, CASE WHEN version_no IS NULL THEN 'no_schema' WHEN doc IS NULL THEN 'malformed'
        WHEN NOT {conforms_to_schema("doc")} THEN 'schema_mismatch'
        WHEN partition_no NOT BETWEEN -1 AND 11 THEN 'bad_partition' END AS error
    FROM (SELECT DISTINCT *, {json_object("payload")} AS doc FROM send_requests)
    LEFT JOIN {TOPIC_SCHEMAS} USING (topic))"""


def _is_breaking_change_sql(old: str, new: str) -> str:
    promotions = "'int>long', 'int>float', 'int>double', 'long>float', 'long>double', 'float>double'"
    return f"""CASE WHEN {new} IS NULL THEN false WHEN {old} IS NULL THEN NOT {new}.has_default
        ELSE ({old}.nullable AND NOT {new}.nullable) OR ({old}.base_type <> {new}.base_type
            AND {old}.base_type || '>' || {new}.base_type NOT IN ({promotions})) END"""


PUBLISH_EVENTS = f"""
SELECT request_id, if(error IS NULL, topic, 'events.dlq') AS destination,
    coalesce(nullif(msg_key, ''), if(error IS NULL, NULL, 'unknown')) AS message_key,
    if(error IS NULL, nullif(partition_no, -1), NULL) AS partition_no, version_no AS schema_version,
    if(error IS NULL, coalesce(len(headers), 0), 0)::INT AS header_count, error
FROM {_VALIDATED_REQUESTS}"""

PUBLISH_BATCH = f"""
WITH messages AS (
    SELECT topic, msg_key, version_no IS NOT NULL AND {conforms_to_schema("doc")} AS sent
    FROM (SELECT DISTINCT *, {json_object("coalesce(payload, '{}')")} AS doc FROM send_requests)
    LEFT JOIN {TOPIC_SCHEMAS} USING (topic))
SELECT topic, count(*) FILTER (sent) AS messages_sent, count(*) FILTER (NOT sent) AS messages_failed,
    count(*) FILTER (sent AND coalesce(msg_key, '') = '') AS keyless_sent, avg(sent::INT) AS success_rate
FROM messages GROUP BY topic"""

DLQ_ALERTS = f"""
WITH letters AS (
    SELECT *, {string_field("original_topic")} AS origin, {string_field("error")} AS fault
    FROM {RECORDS} WHERE topic = 'events.dlq'),
hours AS (
    SELECT if(fault IS NULL, NULL, origin) AS original_topic, if(origin IS NULL, NULL, fault) AS error,
        date_trunc('hour', appended_at) AS hour_start, count(*) AS letters,
        count(*) FILTER (msg_key = 'unknown'::BLOB) AS keyless,
        min(appended_at) AS first_at, max(appended_at) AS last_at
    FROM letters GROUP BY ALL)
SELECT *, letters > 2 * avg(letters) OVER (PARTITION BY original_topic, error) AS alert FROM hours"""

DLQ_REPLAY = f"""
WITH letters AS (
    SELECT *, {string_field("original_topic")} AS original_topic,
        {json_object("(doc -> '$.payload')")} AS payload
    FROM {RECORDS} WHERE topic = 'events.dlq')
SELECT cluster_id, partition_no, log_offset,
    CASE WHEN original_topic IS NULL THEN 'unreadable' WHEN version_no IS NULL THEN 'no_schema'
        WHEN {conforms_to_schema("payload")} THEN 'replayed' ELSE 'still_invalid' END AS outcome,
    original_topic, if(outcome = 'replayed', nullif({string_field("original_key")}, ''), NULL) AS message_key
FROM letters LEFT JOIN {TOPIC_SCHEMAS} s ON s.topic = original_topic"""

SCHEMA_LATEST = f"""
SELECT topic, f.name AS field_name, version_no, schema_id, field_no::INT AS field_no, f.base_type,
    f.nullable AS is_nullable, f.has_default
FROM (SELECT *, unnest(fields) AS f, generate_subscripts(fields, 1) AS field_no FROM {TOPIC_SCHEMAS})"""

SCHEMA_CHANGE_REPORT = f"""
WITH steps AS (
    SELECT *, lag(version_no) OVER w AS previous_version, lag(fields) OVER w AS earlier
    FROM {SCHEMAS} WINDOW w AS (PARTITION BY subject ORDER BY version_no) QUALIFY previous_version NOT NULL),
named AS (
    SELECT *, unnest(list_distinct(list_transform(fields || earlier, lambda f: f.name))) AS field_name
    FROM steps),
paired AS (
    SELECT *, list_filter(earlier, lambda f: f.name = field_name)[1] AS a,
        list_filter(fields, lambda f: f.name = field_name)[1] AS b
    FROM named)
SELECT subject, version_no, field_name, previous_version,
    CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' ELSE 'retyped' END AS difference,
    a.base_type || if(a.nullable, '?', '') AS old_type, b.base_type || if(b.nullable, '?', '') AS new_type,
    {_is_breaking_change_sql("a", "b")} AS breaking
FROM paired WHERE old_type IS DISTINCT FROM new_type"""

SCHEMA_REGISTRATION_GATE = f"""
WITH RECURSIVE offered AS (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version_no) AS n FROM {SCHEMAS}),
judged AS (
    SELECT subject, n, version_no, NULL::INT AS checked_against, 0 AS violations,
        version_no AS standing_version, fields AS standing
    FROM offered WHERE n = 1
    UNION ALL
    SELECT subject, n, version_no, standing_version, faults,
        if(faults = 0, version_no, standing_version), if(faults = 0, fields, standing)
    FROM (
        SELECT o.*, standing_version, standing, len(list_filter(o.fields, lambda b:
            {_is_breaking_change_sql("list_filter(standing, lambda a: a.name = b.name)[1]", "b")}))::INT AS faults
        FROM judged j JOIN offered o ON o.subject = j.subject AND o.n = j.n + 1))
SELECT subject, version_no, checked_against, violations, violations = 0 AS accepted FROM judged"""

SCHEMA_UPGRADE_READ = f"""
WITH checked AS (
    SELECT topic, version_no, doc, {conforms_to_schema("doc")} AS ok, unnest(fields) AS field
    FROM {RECORDS} JOIN {TOPIC_SCHEMAS} USING (topic)),
defaults AS (
    SELECT *, json_type(doc, '/' || field.name) AS kind, coalesce(json_type(list_filter(
        json_extract(schema_text, '$.fields[*]'), lambda f: (f ->> 'name') = field.name)[1],
        '$.default'), 'NULL') AS filler
    FROM checked c JOIN schema_versions s ON subject = topic || '-value' AND c.version_no = s.version_no)
SELECT topic, field.name AS field_name, version_no, count(*) FILTER (ok) AS readable,
    count(*) FILTER (NOT ok) AS unreadable, count(*) FILTER (ok AND kind IS NULL) AS filled_in,
    count(*) FILTER (ok AND coalesce(kind, filler) = 'NULL') AS null_values
FROM defaults GROUP BY ALL"""
