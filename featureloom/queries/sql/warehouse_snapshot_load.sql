SELECT
    as_of_ts::DATE AS as_of_date,
    count(*) AS row_count,
    count(DISTINCT entity_id) AS entities,
    count(DISTINCT feature_version) AS versions,
    count(*) - count(dominant_category) AS null_categories,
    max(as_of_ts) AS max_as_of_ts,
    max(last_active_ts) AS max_last_active_ts
FROM (${compact_snapshots}) GROUP BY ALL
