"""Expected result of the `nightly` job, expressed in DuckDB SQL."""

from millrace.plans.shared_sql import PASSES_EXPECTATIONS

NIGHTLY_RISK_RUN = f"""
WITH silver AS (
    SELECT *, event_timestamp::DATE AS date FROM risk_positions WHERE {PASSES_EXPECTATIONS} AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id, date ORDER BY event_timestamp DESC, position_id DESC) = 1)
SELECT date, desk, currency, count(*) AS positions, sum(greatest(position_value, 0)) AS long_value,
    sum(least(position_value, 0)) AS short_value, max(abs(position_value)) AS largest_value
FROM silver GROUP BY ALL"""
