"""DuckDB SQL queries for the expected final results of the `stream_loads` jobs."""

from millrace.plans.shared_sql import (
    IS_VALUE_IN_RANGE,
    IS_LIVE_TRADE,
    MESSAGE_TRADES,
    NOTIONAL,
    RECORDS,
    SIGN,
    IS_SUPPORTED_CURRENCY,
    int_field,
    number_field,
    string_field,
    trades,
)
from millrace.plans.silver_sql import CDC_APPLY

BRONZE_STREAM_INGEST = """
SELECT cluster_id, topic, partition_no, count(*) AS row_count, count(DISTINCT log_offset) AS distinct_offsets,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_records GROUP BY ALL"""

STREAM_TOPIC_TO_SILVER = (
    f"SELECT * EXCLUDE (cluster_id, partition_no, log_offset) FROM {MESSAGE_TRADES}"
)

STREAM_STATIC_ENRICH = """
SELECT event_id, t.instrument, i.instrument IS NOT NULL AS instrument_known, asset_class, issuer,
    t.currency = i.currency AS currency_matches
FROM trade_events t LEFT JOIN instruments i ON i.instrument = t.instrument"""

STREAM_DEDUP = """
SELECT DISTINCT event_id, trade_id, event_timestamp, received_at, status, quantity, price FROM trade_events"""

STREAM_CDC_APPLY = CDC_APPLY

STREAM_POSITION_QUALITY = f"""
SELECT feed, expectation, count(holds) AS evaluated, count(*) FILTER (NOT holds) AS failed
FROM (
    SELECT feed, unnest([trade_id IS NOT NULL, position_value IS NOT NULL, {IS_SUPPORTED_CURRENCY}, {IS_VALUE_IN_RANGE}]) AS holds,
        unnest(['trade_id_not_null', 'position_value_not_null', 'currency_supported', 'position_value_in_range'])
            AS expectation
    FROM risk_positions)
GROUP BY ALL"""

STREAM_SERVING_QUOTES = """
SELECT instrument, quote_id, venue, event_timestamp, bid, ask, ((bid + ask) * 0.5)::DECIMAL(15, 5) AS mid
FROM market_quotes WHERE instrument IS NOT NULL AND event_timestamp IS NOT NULL AND 0 < bid AND bid <= ask
QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY event_timestamp DESC, quote_id DESC) = 1"""

STREAM_RUNNING_POSITIONS = f"""
SELECT account_id, instrument, count(*) AS live_trades, sum({SIGN} * quantity)::BIGINT AS net_quantity,
    sum({SIGN} * {NOTIONAL}) AS net_cost
FROM {trades()} WHERE {IS_LIVE_TRADE} AND account_id IS NOT NULL AND instrument IS NOT NULL GROUP BY ALL"""

STREAM_EXACTLY_ONCE_TOTALS = f"""
SELECT store, date, count(*) AS records, sum(units)::BIGINT AS units, sum(amount) AS amount
FROM (
    SELECT {string_field("store")} AS store, appended_at::DATE AS date, {int_field("units")} AS units,
        {number_field("amount")} AS amount
    FROM {RECORDS} WHERE topic = 'retail.pos')
WHERE store IS NOT NULL AND units IS NOT NULL AND amount >= 0 GROUP BY ALL"""
