"""Expected results of the `merges` jobs, expressed in DuckDB SQL."""

from millrace.plans.shared_sql import (
    CUTOFF,
    EARLIER_TRADES,
    LATER_TRADES,
    TRADE_SUMMARY,
    trades,
)

SILVER_UPSERT = f"""
SELECT trade_id, event_date, event_id, event_timestamp, received_at, status, account_id, desk, instrument,
    side, quantity, price, currency
FROM {trades()}"""

MERGE_UPDATE_SUBSET = f"""
SELECT trade_id, event_date, coalesce(t.event_id, s.event_id) AS event_id,
    if(s.event_id IS NULL, t.status, s.status) AS status, if(t.event_id IS NULL, s.desk, t.desk) AS desk,
    if(s.event_id IS NULL, t.quantity, s.quantity) AS quantity, if(s.event_id IS NULL, t.price, s.price) AS price
FROM {EARLIER_TRADES} t FULL JOIN {LATER_TRADES} s USING (trade_id, event_date)"""

MERGE_UPDATE_ONLY = f"SELECT {TRADE_SUMMARY} FROM {trades()} SEMI JOIN {EARLIER_TRADES} USING (trade_id, event_date)"

MERGE_DELETE_MATCHED = f"""
SELECT {TRADE_SUMMARY} FROM {EARLIER_TRADES}
ANTI JOIN (SELECT * FROM {LATER_TRADES} WHERE status = 'CANCEL') USING (trade_id, event_date)"""

MERGE_NULL_KEYS = f"""
SELECT {TRADE_SUMMARY} FROM trade_events
QUALIFY row_number() OVER (PARTITION BY trade_id, event_date ORDER BY received_at DESC, event_id DESC) = 1"""

MERGE_PARTITION_SCOPED = f"""
SELECT event_date, count(*) AS row_count, count(*) FILTER (t.event_id IS NULL) AS rows_inserted,
    count(t.event_id + s.event_id) AS rows_updated,
    coalesce(sum(if(s.event_id IS NULL, t.quantity, s.quantity)), 0)::BIGINT AS quantity_sum,
    count(s.event_id) > 0 AS rewritten
FROM {trades("received_at < '2024-01-30'")} t
FULL JOIN {trades("received_at >= '2024-01-30'")} s USING (trade_id, event_date) GROUP BY ALL"""

MERGE_AMBIGUOUS_SOURCE = f"""
SELECT trade_id, event_date, count(DISTINCT s.event_id) AS source_rows, min(s.event_id) AS first_event_id,
    max(s.event_id) AS last_event_id, count(t.event_id) > 0 AS in_target
FROM trade_events s LEFT JOIN {EARLIER_TRADES} t USING (trade_id, event_date)
WHERE s.received_at >= {CUTOFF} AND trade_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL HAVING source_rows > 1"""
