"""DuckDB reference queries for the `gold` jobs."""

from millrace.plans.shared_sql import (
    CUTOFF,
    EARLIER_TRADES,
    IS_LIVE_TRADE,
    LOAD_NO,
    MESSAGE_TRADES,
    NOTIONAL,
    SIGN,
    trades,
)

GOLD_DAILY_PNL = f"""
WITH marks AS (
    SELECT instrument, event_timestamp::DATE AS event_date, ((bid + ask) * 0.5)::DECIMAL(15, 5) AS mark_price
    FROM market_quotes WHERE 0 < bid AND bid <= ask
    QUALIFY row_number() OVER (
        PARTITION BY instrument, event_date ORDER BY event_timestamp DESC, quote_id DESC) = 1)
SELECT desk, instrument, event_date AS date, count(*) AS trade_count,
    sum({SIGN} * quantity)::BIGINT AS net_quantity, sum({NOTIONAL}) AS notional, mark_price,
    sum({SIGN} * quantity * (mark_price - price)::DECIMAL(28, 5)) AS pnl
FROM {trades()} LEFT JOIN marks USING (instrument, event_date) WHERE {IS_LIVE_TRADE}
GROUP BY desk, instrument, event_date, mark_price"""

MEDALLION_TRADES = f"""
SELECT desk, instrument, event_date AS date, asset_class, count(*) AS trade_count,
    sum({SIGN} * quantity)::BIGINT AS net_quantity, sum(if(side = 'BUY', quantity * price, 0)) AS bought,
    sum(if(side = 'SELL', quantity * price, 0)) AS sold
FROM {MESSAGE_TRADES} LEFT JOIN instruments USING (instrument) WHERE status <> 'CANCEL' GROUP BY ALL"""

GOLD_INCREMENTAL_REFRESH = " UNION ALL ".join(
    f"""
    SELECT {version}::BIGINT AS version, desk, event_date, count(*) AS trade_count,
        sum({SIGN} * quantity)::BIGINT AS net_quantity, sum({NOTIONAL}) AS notional
    FROM {trades(f"{LOAD_NO} <= {version}")} WHERE {IS_LIVE_TRADE} GROUP BY desk, event_date"""
    for version in range(3)
)

HISTORICAL_BACKFILL = f"""
SELECT event_date, desk, count(*) AS trade_count, sum({NOTIONAL}) AS notional, written_by
FROM (
    SELECT *, 'initial' AS written_by FROM {trades("received_at < '2024-01-24'")}
    UNION ALL SELECT *, 'backfill' FROM {trades()})
WHERE {IS_LIVE_TRADE} AND (written_by = 'backfill') = (event_date BETWEEN '2024-01-19' AND '2024-01-25') GROUP BY ALL"""

REGULATORY_REPORT = f"""
SELECT event_date, asset_class, t.currency, count(*) AS trades, count(*) FILTER ({IS_LIVE_TRADE}) AS live_trades,
    count(*) FILTER (status = 'CANCEL') AS cancelled_trades, count(DISTINCT account_id) FILTER ({IS_LIVE_TRADE}) AS accounts,
    coalesce(sum({NOTIONAL}) FILTER ({IS_LIVE_TRADE}), 0) AS gross_notional
FROM {EARLIER_TRADES} t LEFT JOIN instruments USING (instrument) GROUP BY ALL"""

REGULATORY_RESTATEMENT = f"""
WITH filed AS (SELECT *, {NOTIONAL} AS notional FROM {EARLIER_TRADES} WHERE {IS_LIVE_TRADE}),
latest AS (SELECT *, {NOTIONAL} AS notional FROM {trades()} WHERE {IS_LIVE_TRADE})
SELECT trade_id, event_date,
    CASE WHEN f.event_id IS NULL THEN 'new' WHEN l.event_id IS NULL THEN 'withdrawn'
        WHEN f.desk IS DISTINCT FROM l.desk OR f.side <> l.side OR f.quantity <> l.quantity OR f.price <> l.price
        THEN 'amended' END AS correction,
    f.notional AS filed_notional, l.notional AS current_notional
FROM filed f FULL JOIN latest l USING (trade_id, event_date)
WHERE event_date < {CUTOFF} AND correction IS NOT NULL"""
