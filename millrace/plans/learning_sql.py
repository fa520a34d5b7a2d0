"""Expected results of the `learning` jobs, expressed in DuckDB SQL."""

_SCORED = """(
    SELECT DISTINCT *, 1 / (1 + exp(-(-6 + 0.5 * ln(1 + if(quantity >= 0, quantity, 0)::DOUBLE)
        + if(venue = 'OTC', 1.2, 0) + if(status = 'AMEND', 1, 0)
        + if(hour(event_timestamp) < 6 OR hour(event_timestamp) > 20, 1.5, 0)))) AS score
    FROM trade_events)"""

ML_TRADE_FEATURES = """
SELECT event_id, account_id, count(*) OVER last_hour AS events_1h,
    coalesce(sum(quantity) OVER last_day, 0)::BIGINT AS volume_24h,
    count(*) FILTER (status = 'CANCEL') OVER last_day AS cancels_24h,
    (t - lag(t) OVER (PARTITION BY account_id ORDER BY t, event_id)) / 1e6 AS seconds_since_previous,
    avg(quantity) OVER last_ten AS mean_quantity_10,
    instrument IS NOT NULL AND row_number() OVER (PARTITION BY account_id, instrument ORDER BY t, event_id) = 1
        AS new_instrument
FROM (SELECT DISTINCT *, epoch_us(event_timestamp) AS t FROM trade_events)
WHERE account_id IS NOT NULL AND t IS NOT NULL
WINDOW last_hour AS (PARTITION BY account_id ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
    last_day AS (PARTITION BY account_id ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
    last_ten AS (PARTITION BY account_id ORDER BY t, event_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

ML_SCORE_EVALUATION = f"""
WITH labels AS (
    SELECT event_id, arg_max(flagged, (reviewed_at, review_id)) AS flagged
    FROM trade_reviews WHERE flagged IS NOT NULL GROUP BY event_id),
examples AS (
    SELECT *, rank() OVER (PARTITION BY desk ORDER BY score)
        + (count(*) OVER (PARTITION BY desk, score) - 1) / 2 AS mid_rank
    FROM {_SCORED} JOIN labels USING (event_id))
SELECT desk, count(*) AS examples, count(*) FILTER (flagged) AS positives,
    count(*) FILTER (score >= 0.5) AS alerts, count(*) FILTER (flagged AND score >= 0.5) AS true_alerts,
    avg(score) AS mean_score, (sum(mid_rank) FILTER (flagged) - positives * (positives + 1) / 2)
        / nullif(positives * (count(*) - positives), 0) AS auc
FROM examples GROUP BY desk"""

STREAM_ML_SCORE = (
    f"SELECT event_id, trade_id, score, score >= 0.5 AS alert FROM {_SCORED}"
)
