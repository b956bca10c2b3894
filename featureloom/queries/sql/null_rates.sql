SELECT
    ingested_at::DATE AS ingest_date,
    column_name,
    column_name NOT IN ('product_id', 'category', 'price', 'attributes_json') AS required,
    count(*) AS row_count,
    count(*) FILTER (cell = '') AS missing,
    count(*) FILTER (cell = '') / count(*) AS missing_rate
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM raw_events)
UNPIVOT (cell FOR column_name IN (* EXCLUDE (ingested_at)))
GROUP BY ALL
