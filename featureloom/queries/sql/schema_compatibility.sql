SELECT
    '1.0.0' AS supported_versions,
    coalesce(string_agg(DISTINCT version ORDER BY version), '') AS schema_versions_seen,
    coalesce(max(version) FILTER (version = '1.0.0'), '') AS compatible_versions,
    coalesce(string_agg(DISTINCT version ORDER BY version) FILTER (version != '1.0.0'), '')
        AS incompatible_versions,
    count(*) FILTER (version = '1.0.0') AS compatible_event_count,
    count(*) FILTER (version != '1.0.0') AS incompatible_event_count,
    if(incompatible_event_count = 0, 'ok', 'warning') AS status,
    if(
        incompatible_event_count = 0,
        'All observed schema versions are supported.',
        'Block new producers until the unsupported schema versions are remediated.'
    ) AS recommended_action
FROM (SELECT schema_version AS version FROM raw_events WHERE schema_version != '')
