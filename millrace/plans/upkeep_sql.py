"""DuckDB SQL queries for the expected results of the `upkeep` jobs."""

from millrace.plans.shared_sql import (
    NEWEST_FIRST,
    int_field,
    number_field,
    on_time_rows,
    string_field,
    trade_messages,
)

_INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _cast_quoted_number_sql(field_name: str, pattern: str, sql_type: str) -> str:
    trimmed_expr = f"trim({string_field(field_name)}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed_expr}, '{pattern}') THEN try_cast({trimmed_expr} AS {sql_type}) END"


_LENIENT_MESSAGES = trade_messages(
    quantity=f"coalesce({int_field('quantity')}, {_cast_quoted_number_sql('quantity', _INTEGER_PATTERN, 'INT')})",
    price=f"coalesce({number_field('price')}, {_cast_quoted_number_sql('price', _NUMBER_PATTERN, 'DOUBLE')})",
)

BRONZE_REPROCESS = f"""
WITH judged AS (
    SELECT mended.*, strict.trade_id IS NULL AS is_recovered
    FROM {_LENIENT_MESSAGES} mended LEFT JOIN {trade_messages()} strict USING (cluster_id, partition_no, log_offset)
    WHERE isfinite(mended.price))
SELECT trade_id, event_date, count(*) FILTER (is_recovered) OVER trade AS recovered,
    CASE WHEN bool_and(is_recovered) OVER trade THEN 'inserted' WHEN is_recovered THEN 'updated' ELSE 'superseded' END
        AS outcome,
    status, quantity, price
FROM judged WINDOW trade AS (PARTITION BY trade_id, event_date)
QUALIFY recovered > 0 AND row_number() OVER (trade ORDER BY {NEWEST_FIRST}) = 1"""


def _price_bars_sql(events_sql: str) -> str:
    return f"""(
    SELECT instrument, date_trunc('hour', event_timestamp) AS window_start, count(*) AS trades,
        sum(quantity)::BIGINT AS volume, last(price ORDER BY event_timestamp, event_id) AS close_price
    FROM {events_sql}
    WHERE status = 'NEW' AND instrument IS NOT NULL AND event_timestamp IS NOT NULL AND quantity > 0 AND price > 0
    GROUP BY ALL)"""


STREAM_BATCH_RECONCILE = f"""
SELECT b.*, s.trades AS streamed_trades, s.volume AS streamed_volume, s.close_price AS streamed_close_price
FROM {_price_bars_sql("(SELECT DISTINCT * FROM trade_events)")} b
LEFT JOIN {_price_bars_sql(on_time_rows("trade_events"))} s USING (instrument, window_start)
WHERE s.trades IS DISTINCT FROM b.trades"""

SLA_MONITOR_INCIDENTS = """
WITH arrivals AS (
    SELECT feed, time_bucket(INTERVAL 5 MINUTE, received_at) + INTERVAL 5 MINUTE AS mark,
        max(event_timestamp) AS newest, bool_or(trade_id IS NULL OR position_value IS NULL) AS incomplete
    FROM risk_positions GROUP BY ALL),
marks AS (
    SELECT feed, unnest(generate_series(min(mark), (SELECT max(mark) FROM arrivals), INTERVAL 5 MINUTE)) AS mark
    FROM arrivals GROUP BY feed),
seen AS (
    SELECT feed, mark, incomplete, max(newest) OVER (PARTITION BY feed ORDER BY mark) AS newest
    FROM marks LEFT JOIN arrivals USING (feed, mark)),
checks AS (
    SELECT feed, 'freshness' AS slo, mark, (newest >= mark - INTERVAL 5 MINUTE) IS NOT TRUE AS failed FROM seen
    UNION ALL SELECT feed, 'completeness', mark, incomplete IS TRUE FROM seen),
runs AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS passes, lead(mark) OVER in_order AS next_mark
    FROM checks WINDOW in_order AS (PARTITION BY feed, slo ORDER BY mark))
SELECT feed, slo, min(mark) AS opened_at, last(next_mark ORDER BY mark) AS closed_at, count(*) AS failed_checks
FROM runs WHERE failed GROUP BY feed, slo, passes"""
