WITH counts AS (
    SELECT
        count(*) - count(DISTINCT event_id) AS duplicate_event_id_count,
        count(*) - count(DISTINCT (entity_id, event_type, event_ts, session_id, coalesce(product_id, '')))
            AS potential_duplicate_event_count,
        count(*) - count(nullif(event_id, '')) AS null_event_id_count,
        count(*) - count(nullif(entity_id, '')) AS null_entity_id_count,
        count(*) - count(nullif(event_type, '')) AS null_event_type_count,
        count(*) - count(event_ts) AS null_event_ts_count,
        count(*) - count(nullif(schema_version, '')) AS null_schema_version_count,
        count(*) - count(nullif(session_id, '')) AS null_session_id_count,
        count(*) - count(nullif(page, '')) AS null_page_count,
        count(*) FILTER (schema_version NOT IN ('', '1.0.0')) AS unsupported_schema_version_count
    FROM raw_events
)
SELECT
    if(greatest(*COLUMNS(*)) = 0, 'ok', 'warning') AS status,
    *,
    (SELECT schema_versions_seen FROM (${schema_compatibility})) AS schema_versions_seen,
    (SELECT incompatible_versions FROM (${schema_compatibility})) AS unsupported_schema_versions
FROM counts
