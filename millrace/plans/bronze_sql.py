"""DuckDB reference queries for the `bronze` jobs."""

_FILES = r"""(
    SELECT *, if(lines[1] = '', [], string_split(
        translate(lines[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',')) AS header
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM staged_files))"""


def _complete_lines_sql(files: str) -> str:
    return f"""(
        SELECT file_id, header, line_no::INT AS line_no, string_split(line, ',') AS cells
        FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM {files})
        WHERE line_no > 1 AND line <> '' AND len(cells) = len(header))"""


PARTITION_PRUNED_READ = """
SELECT received_at::DATE AS ingest_date, desk, count(*) AS row_count, count(DISTINCT event_id) AS events,
    count(*) FILTER (event_date < received_at::DATE) AS backdated_rows,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM trade_events WHERE ingest_date BETWEEN '2024-01-23' AND '2024-01-24' GROUP BY ALL"""

BRONZE_SCHEMA_ENFORCED = f"""
WITH judged AS (
    SELECT *, ['receipt_id', 'store', 'sku', 'units', 'amount', 'sold_at'] AS declared,
        list_sort(list_distinct(list_filter(header, lambda name: name NOT IN declared))) AS extra,
        list_sort(list_filter(declared, lambda name: name NOT IN header)) AS lacking,
        len(header) > 0 AND list_unique(header) = len(header) AND len(extra) = 0 AS accepted
    FROM {_FILES})
SELECT file_id, accepted, if(len(extra) > 0, array_to_string(extra, ','), NULL) AS extra_columns,
    if(len(lacking) > 0, array_to_string(lacking, ','), NULL) AS missing_columns,
    if(accepted, coalesce(n, 0), 0) AS rows_appended
FROM judged LEFT JOIN (SELECT file_id, count(*) AS n FROM {_complete_lines_sql("judged")} GROUP BY ALL)
USING (file_id)"""

SCHEMA_EVOLUTION_APPEND = f"""
WITH files AS (
    SELECT * FROM {_FILES} WHERE len(header) > 0 AND list_unique(header) = len(header)
        AND list_bool_and(list_transform(header, lambda name: name SIMILAR TO '[a-z_]+'))),
table_rows AS {_complete_lines_sql("files")},
names AS (
    SELECT column_name, min((staged_at >= '2024-01-24')::INT) AS first_load
    FROM (SELECT unnest(header) AS column_name, staged_at FROM files) GROUP BY ALL),
cells AS (SELECT unnest(header) AS column_name, nullif(unnest(cells), '') AS cell FROM table_rows)
SELECT column_name, first_load, count(cell) AS filled_rows,
    (SELECT count(*) FROM table_rows) - count(cell) AS null_rows, count(DISTINCT cell) AS distinct_values
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name, first_load"""

WAREHOUSE_BULK_LOAD = rf"""
WITH files AS (
    SELECT * FROM {_FILES}
    QUALIFY row_number() OVER (PARTITION BY file_name, file_text ORDER BY staged_at, file_id) = 1),
texts AS (
    SELECT file_id, line_no, cells[list_position(header, 'receipt_id')] AS receipt_id,
        cells[list_position(header, 'store')] AS store, cells[list_position(header, 'sku')] AS sku,
        cells[list_position(header, 'units')] AS units, cells[list_position(header, 'amount')] AS amount,
        cells[list_position(header, 'sold_at')] AS sold_at
    FROM {_complete_lines_sql("files")})
SELECT file_id, line_no, receipt_id, nullif(store, '') AS store, nullif(sku, '') AS sku, units::INT AS units,
    amount::DECIMAL(14, 2) AS amount, sold_at::TIMESTAMP AS sold_at
FROM texts
WHERE receipt_id <> '' AND units SIMILAR TO '-?\d{{1,9}}' AND amount SIMILAR TO '-?\d{{1,12}}(\.\d\d?)?'
    AND strftime(try_cast(sold_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = sold_at"""
