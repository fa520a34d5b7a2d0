"""DuckDB SQL reference queries that define the expected results of selected jobs."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1) ON true
"""

TOP_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN max(embedding)] AS weights FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.weights, other.weights)]), 0)::BIGINT AS score
    FROM quantised query JOIN quantised other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
