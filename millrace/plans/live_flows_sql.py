"""Expected final results of the `live_flows` jobs, expressed in DuckDB SQL."""

from millrace.plans.shared_sql import (
    MESSAGE_TRADES,
    NEWEST_FIRST,
    RECORDS,
    number_field,
    on_time_rows,
    string_field,
)
from millrace.plans.stream_analytics_sql import STREAM_TRADE_QUOTE_MATCH

STREAM_MEDALLION_EXPOSURE = f"""
WITH positions AS (
    SELECT * FROM (
        SELECT {string_field("trade_id")} AS trade_id, {string_field("currency")} AS currency,
            {number_field("position_value")} AS position_value, appended_at, cluster_id, partition_no, log_offset
        FROM {RECORDS} WHERE topic = 'risk.positions')
    WHERE COLUMNS(*) IS NOT NULL AND abs(position_value) <= 1e12
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {NEWEST_FIRST}) = 1)
SELECT desk, currency, count(*) AS trades, coalesce(sum(abs(position_value)), 0) AS gross_exposure
FROM {MESSAGE_TRADES} LEFT JOIN positions USING (trade_id) WHERE status <> 'CANCEL' GROUP BY ALL"""

STREAM_TRADE_SURVEILLANCE = f"""
SELECT desk, date_trunc('hour', event_timestamp) AS window_start, count(*) AS bookings, count(quote_id) AS quoted,
    count(*) FILTER (m.outside_spread) AS outside_spread,
    max(1 / (1 + exp(6 - 0.5 * ln(1::DOUBLE + greatest(quantity, 0)) - if(venue = 'OTC', 1.2, 0)
        - if(hour(event_timestamp) NOT BETWEEN 6 AND 20, 1.5, 0)))) AS max_score
FROM ({STREAM_TRADE_QUOTE_MATCH}) m JOIN {on_time_rows("trade_events")} USING (event_id) GROUP BY ALL"""
