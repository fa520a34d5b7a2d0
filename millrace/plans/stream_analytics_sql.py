"""DuckDB SQL queries for the expected final results of the `stream_analytics` jobs."""

from millrace.plans.shared_sql import DELIVERIES, NOTIONAL, on_time_rows

_BOOKINGS = f"(SELECT * FROM {on_time_rows('trade_events')} WHERE status = 'NEW')"
_VALUATIONS = f"""{on_time_rows("risk_positions")} p ON p.trade_id = t.trade_id
    AND p.event_timestamp BETWEEN t.event_timestamp AND t.event_timestamp + INTERVAL 5 MINUTE"""

STREAM_TUMBLING_BARS = f"""
SELECT instrument, date_trunc('hour', event_timestamp) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, first(price ORDER BY event_timestamp, event_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price, last(price ORDER BY event_timestamp, event_id) AS close_price,
    count(*) AS trades, sum(quantity)::BIGINT AS volume, sum({NOTIONAL})::DOUBLE / volume AS vwap
FROM {_BOOKINGS} WHERE instrument IS NOT NULL AND quantity > 0 AND price > 0 GROUP BY instrument, window_start"""

STREAM_SLIDING_VOLUME = f"""
SELECT desk, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trades,
    sum(quantity)::BIGINT AS volume, sum({NOTIONAL}) AS notional, max(quantity) AS largest_quantity
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {_BOOKINGS} WHERE quantity > 0 AND price > 0)
GROUP BY desk, window_start"""

STREAM_ACCOUNT_SESSIONS = f"""
WITH paced AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY account_id ORDER BY event_timestamp)
        + INTERVAL 30 MINUTE AS after_pause
    FROM {on_time_rows("trade_events")} WHERE account_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id ORDER BY event_timestamp) AS session_no
    FROM paced)
SELECT account_id, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 30 MINUTE AS session_end,
    count(*) AS events, count(*) FILTER (status = 'CANCEL') AS cancels,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS volume
FROM numbered GROUP BY account_id, session_no"""

STREAM_DELIVERY_METRICS = f"""
SELECT topic, time_bucket(INTERVAL 5 MINUTE, reported_at) AS window_start,
    count(*) FILTER (sent) AS messages_sent, count(*) FILTER (NOT sent) AS messages_failed,
    avg((NOT sent)::INT) AS error_rate, coalesce(sum(value_bytes) FILTER (sent), 0)::BIGINT AS bytes_sent,
    coalesce(avg(latency) FILTER (sent), 0) AS avg_latency_ms,
    count(*) FILTER (sent AND latency > 100) AS slow_deliveries
FROM {DELIVERIES} GROUP BY ALL"""

STREAM_JOIN_VALUATIONS = f"""
SELECT event_id, position_id, t.trade_id, t.event_timestamp AS booked_at, p.event_timestamp AS valued_at,
    (epoch_us(valued_at) - epoch_us(booked_at)) / 1000 AS delay_ms, position_value
FROM {_BOOKINGS} t JOIN {_VALUATIONS}"""

STREAM_JOIN_UNVALUED = f"""
SELECT event_id, position_id, t.trade_id, t.desk, t.event_timestamp AS booked_at, p.event_timestamp AS valued_at
FROM {_BOOKINGS} t LEFT JOIN {_VALUATIONS}"""

STREAM_JOIN_TRADED_QUOTES = f"""
SELECT quote_id, instrument, venue, event_timestamp, bid, ask FROM {on_time_rows("market_quotes")} q
SEMI JOIN {_BOOKINGS} t ON t.instrument = q.instrument AND t.venue = q.venue
    AND t.event_timestamp BETWEEN q.event_timestamp AND q.event_timestamp + INTERVAL 60 SECOND"""

STREAM_TRADE_QUOTE_MATCH = f"""
SELECT event_id, t.instrument, price, quote_id, bid, ask, price < bid OR price > ask AS outside_spread
FROM {_BOOKINGS} t LEFT JOIN (SELECT * FROM {on_time_rows("market_quotes")} WHERE 0 < bid AND bid <= ask) q
    ON q.instrument = t.instrument
    AND q.event_timestamp BETWEEN t.event_timestamp - INTERVAL 60 SECOND AND t.event_timestamp
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY q.event_timestamp DESC, quote_id DESC) = 1"""

STREAM_LATE_ROWS = """
WITH judged AS (
    SELECT *, (epoch_us(max(event_timestamp) OVER earlier_minutes) - epoch_us(event_timestamp) - 600000000) / 1e6
        AS behind
    FROM (SELECT DISTINCT * FROM market_quotes) WHERE event_timestamp <= received_at
    WINDOW earlier_minutes AS (ORDER BY date_trunc('minute', received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING))
SELECT venue, date_trunc('hour', event_timestamp) AS window_start,
    count(*) FILTER (behind IS NULL OR behind <= 0) AS kept_rows, count(*) FILTER (behind > 0) AS late_rows,
    max(behind) FILTER (behind > 0) AS max_late_seconds
FROM judged GROUP BY ALL"""

STREAM_SILENCE_ALERTS = f"""
SELECT venue, event_timestamp AS silent_from,
    lead(event_timestamp) OVER (PARTITION BY venue ORDER BY event_timestamp) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(event_timestamp) OVER ())) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT venue, event_timestamp FROM {on_time_rows("market_quotes")} WHERE venue IS NOT NULL)
QUALIFY silent_seconds > 300"""
