"""DuckDB SQL queries for the expected results of the `topic_health` jobs."""

from millrace.plans.shared_sql import (
    DELIVERIES,
    NOW,
    PERIOD_HOURS,
    RECORDS,
    string_field,
)

_LATEST_COMMITS = """(
    SELECT * FROM offset_commits QUALIFY row_number() OVER (
        PARTITION BY consumer_group, cluster_id, topic, partition_no
        ORDER BY committed_at DESC, commit_id DESC) = 1)"""

PRODUCER_METRICS = f"""
WITH outcomes AS (
    SELECT topic, sent, value_bytes, latency, false AS letter FROM {DELIVERIES}
    UNION ALL
    SELECT {string_field("original_topic")}, false, NULL, NULL, true FROM {RECORDS} WHERE topic = 'events.dlq')
SELECT topic, count(*) FILTER (sent) AS messages_sent, count(*) FILTER (NOT sent) AS messages_failed,
    count(*) FILTER (letter) AS dead_letters, coalesce(sum(value_bytes) FILTER (sent), 0)::BIGINT AS bytes_sent,
    coalesce(sum(latency) FILTER (sent), 0) AS total_latency_ms,
    coalesce(avg(latency) FILTER (sent), 0) AS avg_latency_ms,
    count(*) FILTER (sent AND latency > 100) AS slow_deliveries, avg(sent::INT) AS success_rate
FROM outcomes WHERE topic IS NOT NULL GROUP BY topic"""

PRODUCER_BATCH_FILL = """
WITH batches AS (
    SELECT producer, topic, min(sent_at)::DATE AS date, count(*) AS n, bool_or(error IS NOT NULL) AS failed,
        sum(coalesce(value_bytes, 0)) / 65536 AS fill
    FROM delivery_reports WHERE batch_id IS NOT NULL GROUP BY producer, topic, batch_id)
SELECT producer, topic, date, count(*) AS batches, sum(n)::BIGINT AS messages,
    count(*) FILTER (failed) AS failed_batches, avg(fill) AS mean_fill, max(fill) AS max_fill
FROM batches GROUP BY ALL"""

CONSUMER_LAG = f"""
WITH logs AS (
    SELECT cluster_id, topic, partition_no, min(log_offset) AS start_offset, max(log_offset) + 1 AS end_offset
    FROM topic_records GROUP BY ALL),
followed AS (
    SELECT consumer_group, cluster_id, topic, logs.partition_no
    FROM offset_commits JOIN logs USING (cluster_id, topic)
    UNION SELECT consumer_group, cluster_id, topic, partition_no FROM offset_commits)
SELECT followed.*, end_offset, next_offset AS committed_offset,
    CASE WHEN end_offset IS NULL THEN 0 WHEN next_offset IS NULL THEN end_offset - start_offset
        ELSE greatest(end_offset - next_offset, 0) END AS offset_lag
FROM followed LEFT JOIN logs USING (cluster_id, topic, partition_no)
LEFT JOIN {_LATEST_COMMITS} USING (consumer_group, cluster_id, topic, partition_no)"""

CONSUMER_LAG_HISTORY = f"""
WITH clock AS (SELECT hour_start + INTERVAL 1 HOUR AS as_of FROM {PERIOD_HOURS}),
logs AS (
    SELECT cluster_id, topic, partition_no, as_of, max(log_offset) + 1 AS end_offset
    FROM topic_records JOIN clock ON appended_at < as_of GROUP BY ALL),
cursors AS (
    SELECT consumer_group, cluster_id, topic, partition_no, as_of,
        arg_max(next_offset, (committed_at, commit_id)) AS next_offset
    FROM offset_commits JOIN clock ON committed_at < as_of GROUP BY ALL)
SELECT consumer_group, topic, as_of, count(*) AS active_partitions,
    sum(greatest(end_offset - next_offset, 0))::BIGINT AS total_lag,
    max(greatest(end_offset - next_offset, 0)) AS max_lag
FROM cursors JOIN logs USING (cluster_id, topic, partition_no, as_of) GROUP BY ALL"""

STREAMING_HEALTH_CHECK = f"""
WITH followed AS (
    SELECT consumer_group, cluster_id, topic, max(committed_at) AS last_commit_at
    FROM offset_commits GROUP BY ALL),
pending AS (
    SELECT consumer_group, cluster_id, topic, count(*) AS n, min(appended_at) AS oldest_pending_at
    FROM followed JOIN {RECORDS} USING (cluster_id, topic)
    LEFT JOIN {_LATEST_COMMITS} USING (consumer_group, cluster_id, topic, partition_no)
    WHERE next_offset IS NULL OR log_offset >= next_offset GROUP BY ALL)
SELECT consumer_group, cluster_id, topic, coalesce(n, 0) AS pending_records, oldest_pending_at, last_commit_at,
    CASE WHEN n IS NULL OR oldest_pending_at >= {NOW} - INTERVAL 5 MINUTE THEN 'ok'
        WHEN last_commit_at < {NOW} - INTERVAL 5 MINUTE THEN 'stalled' ELSE 'lagging' END AS health
FROM followed LEFT JOIN pending USING (consumer_group, cluster_id, topic)"""

THROUGHPUT_SLO = f"""
WITH minutes AS (
    SELECT topic, date_trunc('hour', appended_at) AS hour_start, minute(appended_at), count(*) AS n,
        sum(octet_length(msg_value)) AS size
    FROM {RECORDS} GROUP BY ALL),
hours AS (
    SELECT topic, hour_start, coalesce(sum(n), 0)::BIGINT AS records,
        coalesce(sum(size), 0)::BIGINT AS value_bytes, coalesce(max(n), 0) AS peak_per_minute
    FROM (SELECT * FROM (SELECT DISTINCT topic FROM topic_records), {PERIOD_HOURS})
    LEFT JOIN minutes USING (topic, hour_start) GROUP BY ALL)
SELECT *, records * 4 * 336 < sum(records) OVER (PARTITION BY topic) AS below_floor FROM hours"""

TOPIC_DELIVERY_AUDIT = """
WITH addressed AS (
    SELECT cluster_id, topic, partition_no, log_offset, msg_key, msg_value, count(*) AS copies
    FROM topic_records GROUP BY ALL),
compared AS (
    SELECT *, coalesce(log_offset - 1 - lag(log_offset) OVER (
            PARTITION BY cluster_id, topic, partition_no ORDER BY log_offset), 0) AS gap,
        row_number() OVER (
            PARTITION BY cluster_id, topic, partition_no, msg_key, msg_value ORDER BY log_offset) AS send_no
    FROM addressed)
SELECT cluster_id, topic, partition_no, count(*) AS records, sum(copies - 1)::BIGINT AS rereads,
    sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
    count(*) FILTER (send_no > 1 AND msg_value IS NOT NULL) AS resends
FROM compared GROUP BY ALL"""

TOPIC_CAPACITY_PLAN = """
WITH loads AS (
    SELECT cluster_id, topic,
        count(*) OVER (PARTITION BY cluster_id, topic, appended_at::DATE) AS in_day,
        count(*) OVER (PARTITION BY cluster_id, topic, date_trunc('minute', appended_at)) AS in_minute,
        count(*) OVER (PARTITION BY cluster_id, topic, partition_no, date_trunc('minute', appended_at)) AS in_partition,
        sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)) OVER (
            PARTITION BY cluster_id, topic ORDER BY appended_at::DATE RANGE INTERVAL 6 DAY PRECEDING) AS in_week
    FROM (SELECT DISTINCT * FROM topic_records))
SELECT cluster_id, topic, count(*) AS records, max(in_day) AS peak_per_day, max(in_minute) AS peak_per_minute,
    max(max(in_partition)) OVER (PARTITION BY cluster_id) AS proven_per_partition,
    ceil(2 * peak_per_minute / proven_per_partition)::BIGINT AS partitions_needed,
    (6 * max(in_week))::BIGINT AS disk_bytes_needed
FROM loads GROUP BY cluster_id, topic"""
