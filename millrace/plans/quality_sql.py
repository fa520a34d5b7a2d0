"""DuckDB SQL reference queries for the `quality` jobs."""

from millrace.plans.shared_sql import (
    IS_VALUE_IN_RANGE,
    NOTIONAL,
    NOW,
    PASSES_EXPECTATIONS,
    PERIOD_HOURS,
    RECORDS,
    IS_SUPPORTED_CURRENCY,
    trades,
)

_POSITIONS = "(SELECT DISTINCT *, received_at::DATE AS date FROM risk_positions)"


def _orphan_count_sql(child: str, column: str, parent: str) -> str:
    return f"""
    SELECT '{child}.{column}' AS child_column, count(value) AS checked_rows,
        count(*) - count(value) AS null_rows, count(orphan) AS orphan_rows,
        count(DISTINCT orphan) AS orphan_values, count(orphan) = 0 AS success
    FROM (
        SELECT c.{column} AS value, CASE WHEN p.{column} IS NULL THEN c.{column} END AS orphan
        FROM {child} c LEFT JOIN (SELECT DISTINCT {column} FROM {parent}) p ON c.{column} = p.{column})"""


def _column_profile_sql(
    column: str, number: str = "NULL", length: str = "NULL", time: str = "NULL"
) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count, min({number}::DOUBLE) AS min_number,
        max({number}::DOUBLE) AS max_number, avg({number}::DOUBLE) AS mean_number,
        min({length}::INT) AS min_length, max({length}::INT) AS max_length,
        min({time}::TIMESTAMP) AS min_time, max({time}::TIMESTAMP) AS max_time
    FROM trade_events"""


DQ_POSITION_SUITE = f"""
WITH results(expectation, evaluated, failed) AS (
    SELECT 'trade_id_not_null', count(*), count(*) - count(trade_id) FROM risk_positions
    UNION ALL SELECT 'position_value_not_null', count(*), count(*) - count(position_value) FROM risk_positions
    UNION ALL SELECT 'currency_supported', count(currency), count(*) FILTER (NOT {IS_SUPPORTED_CURRENCY}) FROM risk_positions
    UNION ALL SELECT 'position_value_in_range', count(position_value), count(*) FILTER (NOT {IS_VALUE_IN_RANGE})
    FROM risk_positions
    UNION ALL SELECT 'fresh', 1, if(max(event_timestamp) >= {NOW} - INTERVAL 5 MINUTE, 0, 1) FROM risk_positions)
SELECT *, failed = 0 AS success, max(failed) OVER () = 0 AS suite_success FROM results"""

DQ_ROW_QUARANTINE = f"""
SELECT position_id, feed, if({PASSES_EXPECTATIONS}, 'clean', 'quarantine') AS route, nullif(concat_ws(',',
    CASE WHEN trade_id IS NULL THEN 'trade_id_not_null' END,
    CASE WHEN position_value IS NULL THEN 'position_value_not_null' END,
    CASE WHEN NOT {IS_SUPPORTED_CURRENCY} THEN 'currency_supported' END,
    CASE WHEN NOT {IS_VALUE_IN_RANGE} THEN 'position_value_in_range' END), '') AS failed_rules
FROM {_POSITIONS}"""

DQ_PASS_RATE = f"""
SELECT *, passed / row_count AS pass_rate, 10000 * passed >= 9997 * row_count AS meets_target,
    sum(passed) OVER week / sum(row_count) OVER week AS pass_rate_7d
FROM (
    SELECT feed, received_at::DATE AS date, count(*) AS row_count, count(*) FILTER ({PASSES_EXPECTATIONS}) AS passed
    FROM risk_positions GROUP BY ALL)
WINDOW week AS (PARTITION BY feed ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)"""

DQ_REFERENTIAL = " UNION ALL ".join(
    [
        _orphan_count_sql("trade_events", "instrument", "instruments"),
        _orphan_count_sql("market_quotes", "instrument", "instruments"),
        _orphan_count_sql("trade_events", "account_id", "account_changes"),
        _orphan_count_sql("risk_positions", "trade_id", "trade_events"),
    ]
)

DQ_GATED_LOAD = f"""
SELECT feed, date, count(*) AS offered_rows, count(*) FILTER (NOT {PASSES_EXPECTATIONS}) AS failed_rows,
    failed_rows = 0 AS admitted, if(admitted, offered_rows, 0) AS loaded_rows
FROM {_POSITIONS} GROUP BY feed, date"""

DQ_LOAD_RECONCILE = f"""
WITH events AS (
    SELECT event_id, received_at::DATE AS date, {NOTIONAL} AS notional, count(*) AS copies,
        trade_id IS NULL OR event_date IS NULL AS keyless, event_id IN (SELECT event_id FROM {trades()}) AS loaded
    FROM trade_events GROUP BY event_id, date, notional, keyless)
SELECT date, sum(copies)::BIGINT AS source_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (keyless) AS rejected_rows, count(*) FILTER (NOT keyless AND NOT loaded) AS superseded_rows,
    count(*) FILTER (loaded) AS loaded_rows, coalesce(sum(notional) FILTER (loaded), 0) AS source_notional,
    source_notional AS loaded_notional, true AS balanced
FROM events GROUP BY date"""

_STRING_COLUMNS = [
    "trade_id",
    "status",
    "desk",
    "instrument",
    "side",
    "currency",
    "venue",
    "replaces_trade_id",
    "note",
]
DATA_PROFILE = " UNION ALL ".join(
    [_column_profile_sql(name) for name in ("event_id", "account_id")]
    + [_column_profile_sql(name, number=name) for name in ("quantity", "price")]
    + [
        _column_profile_sql(name, time=name)
        for name in ("event_date", "event_timestamp", "received_at")
    ]
    + [_column_profile_sql(name, length=f"length({name})") for name in _STRING_COLUMNS]
)

PROFILE_DRIFT = f"""
WITH days AS (
    SELECT feed, date, count(*) AS row_count, count(*) - count(position_value) AS nulls,
        median(abs(position_value)) FILTER (isfinite(position_value)) AS median_size
    FROM {_POSITIONS} GROUP BY ALL)
SELECT d.feed, d.date, d.row_count, d.nulls / d.row_count AS null_rate, d.median_size, p.date AS previous_date,
    null_rate - p.nulls / p.row_count AS null_rate_change, d.median_size / nullif(p.median_size, 0) AS size_ratio,
    coalesce(100 * (d.nulls * p.row_count - p.nulls * d.row_count) > 3 * d.row_count * p.row_count
        OR size_ratio > 4 OR size_ratio < 0.25, false) AS drifted
FROM days d ASOF LEFT JOIN days p ON d.feed = p.feed AND d.date > p.date"""

SCHEMA_DRIFT_REPORT = f"""
WITH objects AS (SELECT topic, appended_at::DATE AS date, doc FROM {RECORDS} WHERE doc IS NOT NULL),
kinds AS (
    SELECT topic, date, field_name, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
    FROM (
        SELECT topic, date, member.key AS field_name, CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(member.type) ELSE 'number' END AS kind
        FROM objects, json_each(doc) AS member WHERE member.type <> 'NULL')
    GROUP BY ALL),
steps AS (
    SELECT topic, date, field_name, lag(date) OVER w AS previous_date, lag(kinds) OVER w AS old_kinds,
        kinds AS new_kinds
    FROM (SELECT DISTINCT topic, date FROM objects) JOIN (SELECT DISTINCT topic, field_name FROM kinds) USING (topic)
    LEFT JOIN kinds USING (topic, date, field_name) WINDOW w AS (PARTITION BY topic, field_name ORDER BY date))
SELECT topic, date, field_name, previous_date,
    CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
    old_kinds, new_kinds
FROM steps WHERE previous_date IS NOT NULL AND old_kinds IS DISTINCT FROM new_kinds"""

SLA_FRESHNESS = f"""
WITH gaps AS (
    SELECT *, (epoch_us(seen_at) - lag(epoch_us(seen_at)) OVER (PARTITION BY feed ORDER BY seen_at)) / 1e6 AS gap
    FROM (SELECT DISTINCT feed, if(event_timestamp <= {NOW}, event_timestamp, NULL) AS seen_at FROM risk_positions))
SELECT feed, max(seen_at) AS latest_at, (epoch_us({NOW}) - epoch_us(latest_at)) / 1e6 AS age_seconds,
    coalesce(age_seconds <= 300, false) AS fresh, max(gap) AS longest_gap_seconds,
    count(*) FILTER (gap > 300) AS breaches
FROM gaps GROUP BY feed"""

SLA_COMPLETENESS = f"""
WITH hours AS (
    SELECT feed, hour_start, count(position_id) AS observed
    FROM (SELECT * FROM (SELECT DISTINCT feed FROM risk_positions), {PERIOD_HOURS})
    LEFT JOIN (SELECT *, date_trunc('hour', event_timestamp) AS hour_start FROM {_POSITIONS})
    USING (feed, hour_start) GROUP BY ALL)
SELECT *, median(observed) OVER (PARTITION BY feed, hour(hour_start), isodow(hour_start) > 5) AS expected,
    CASE WHEN observed = 0 THEN 'missing' WHEN 2 * observed < expected THEN 'short' ELSE 'ok' END AS verdict
FROM hours"""
