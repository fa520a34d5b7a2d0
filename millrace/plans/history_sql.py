"""Expected results of the `history` jobs, expressed in DuckDB SQL."""

from millrace.plans.shared_sql import (
    CUTOFF,
    EARLIER_TRADES,
    FIRST_LOAD,
    LOAD_NO,
    NOW,
    TRADE_SUMMARY,
    trades,
)

_FIRST_TRADES = trades(f"{LOAD_NO} = 0")

TIME_TRAVEL_VERSION = f"""
SELECT 'first' AS request, 0::BIGINT AS version, {TRADE_SUMMARY} FROM {_FIRST_TRADES}
UNION ALL SELECT 'both', 1, {TRADE_SUMMARY} FROM {EARLIER_TRADES}
UNION ALL SELECT 'latest', 2, {TRADE_SUMMARY} FROM {trades()}"""

TIME_TRAVEL_TIMESTAMP = f"""
SELECT TIMESTAMP '2024-01-25 23:59:59' AS as_of, 0::BIGINT AS version, {TRADE_SUMMARY} FROM {_FIRST_TRADES}
UNION ALL SELECT {CUTOFF}, 1, {TRADE_SUMMARY} FROM {EARLIER_TRADES}"""

CHANGE_FEED = f"""
WITH kept AS (
    SELECT trade_id, event_date, {LOAD_NO} AS load_no,
        CASE WHEN status IS DISTINCT FROM 'CANCEL' THEN struct_pack(event_id, status, desk, quantity, price)
        END AS new_row
    FROM trade_events WHERE trade_id IS NOT NULL AND event_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_id, event_date, load_no ORDER BY received_at DESC, event_id DESC) = 1),
steps AS (SELECT *, lag(new_row) OVER (PARTITION BY trade_id, event_date ORDER BY load_no) AS old_row FROM kept),
changes AS (
    SELECT *, if(old_row IS NULL, 'insert', 'update_postimage') AS kind, new_row AS image
    FROM steps WHERE new_row IS NOT NULL
    UNION ALL
    SELECT *, if(new_row IS NULL, 'delete', 'update_preimage'), old_row FROM steps WHERE old_row IS NOT NULL)
SELECT load_no::BIGINT AS _commit_version, kind AS _change_type,
    [{FIRST_LOAD}, {CUTOFF}, {NOW}][load_no + 1] AS _commit_timestamp, trade_id, event_date, image.*
FROM changes"""

TABLE_ROLLBACK = f"SELECT {TRADE_SUMMARY} FROM {trades(f'{LOAD_NO} <> 1')}"

VACUUM_RETENTION = f"""
WITH versions AS (
    SELECT *, coalesce(lead(committed_at) OVER (ORDER BY version) >= {NOW} - INTERVAL 168 HOUR, true) AS retained
    FROM (VALUES (0::BIGINT, TIMESTAMP '2024-01-19'), (1, {FIRST_LOAD}), (2, {CUTOFF}), (3, {NOW}))
        AS commits(version, committed_at))
SELECT *, CASE WHEN retained THEN (
    SELECT count(DISTINCT (trade_id, event_date)) FROM trade_events
    WHERE trade_id IS NOT NULL AND event_date IS NOT NULL AND (received_at < committed_at OR version = 3))
    END AS row_count
FROM versions"""
