"""DuckDB SQL reference queries for the `silver` jobs."""

from millrace.plans.shared_sql import RECORDS, trades


def _field_text_sql(name: str) -> str:
    return f"trim(doc ->> '$.{name}', ' ')"


def _integer_field_sql(name: str) -> str:
    return f"try_cast(regexp_extract({_field_text_sql(name)}, '^-?(0|[1-9][0-9]*)$') AS BIGINT)"


SILVER_DEDUP_LATEST = """
SELECT trade_id, position_id, event_timestamp, feed, position_value, currency,
    count(DISTINCT position_id) OVER trade AS valuations, count(*) OVER trade AS raw_rows
FROM risk_positions WHERE trade_id IS NOT NULL WINDOW trade AS (PARTITION BY trade_id)
QUALIFY row_number() OVER (trade ORDER BY event_timestamp DESC NULLS LAST, position_id DESC) = 1"""

SILVER_TYPECAST = rf"""
SELECT cluster_id, partition_no, log_offset, try_cast({_integer_field_sql("units")} AS INT) AS units,
    try_cast(regexp_extract({_field_text_sql("amount")}, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS amount,
    CASE WHEN {_integer_field_sql("event_time_ms")} BETWEEN 0 AND 4102444800000
        THEN make_timestamp({_integer_field_sql("event_time_ms")} * 1000) END AS sold_at,
    if(doc IS NULL, 'msg_value', nullif(concat_ws(',',
        CASE WHEN amount IS NULL AND {_field_text_sql("amount")} NOT NULL THEN 'amount' END,
        CASE WHEN sold_at IS NULL AND {_field_text_sql("event_time_ms")} NOT NULL THEN 'event_time_ms' END,
        CASE WHEN units IS NULL AND {_field_text_sql("units")} NOT NULL THEN 'units' END), '')) AS failed_fields
FROM {RECORDS} WHERE topic = 'retail.pos'"""

SILVER_ENRICH = f"""
SELECT trade_id, event_date, event_id, i.instrument IS NOT NULL AS instrument_known, asset_class, issuer,
    coalesce(op <> 'D', false) AS account_known, if(account_known, after_image.territory, NULL) AS territory,
    if(account_known, after_image.tier, NULL) AS tier
FROM {trades()} t LEFT JOIN instruments i ON i.instrument = t.instrument
LEFT JOIN account_changes a ON a.account_id = t.account_id AND changed_at <= event_timestamp
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY change_id DESC) = 1"""

CDC_APPLY = """
SELECT account_id, change_id, changed_at, after_image.* FROM account_changes
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_id DESC) = 1 AND op <> 'D'"""

CDC_ACCOUNT_HISTORY = """
SELECT change_id, account_id, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
    lead(change_id) OVER w IS NULL AS is_current, coalesce(lead(op) OVER w = 'D', false) AS ended_by_delete,
    after_image.*
FROM (SELECT DISTINCT * FROM account_changes)
WINDOW w AS (PARTITION BY account_id ORDER BY change_id) QUALIFY op <> 'D'"""

TRADE_REBOOK_LINEAGE = """
WITH RECURSIVE links AS (
    SELECT trade_id, replaces_trade_id AS parent FROM trade_events WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC, event_id DESC) = 1),
walks AS (
    SELECT trade_id, parent AS reached, [trade_id] AS path FROM links WHERE parent IS NOT NULL
    UNION ALL
    SELECT w.trade_id, l.parent, list_append(path, reached)
    FROM walks w JOIN links l ON l.trade_id = reached AND l.parent IS NOT NULL AND reached NOT IN path),
ends AS (
    SELECT w.trade_id, reached, len(path)::INT AS depth, if(l.trade_id IS NULL, 'dangling', 'complete') AS outcome
    FROM walks w LEFT JOIN links l ON l.trade_id = reached WHERE l.parent IS NULL)
SELECT trade_id, reached AS root_trade_id, depth, coalesce(outcome, 'loop') AS outcome
FROM links LEFT JOIN ends USING (trade_id) WHERE parent IS NOT NULL"""
