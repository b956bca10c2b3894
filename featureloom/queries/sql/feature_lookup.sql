WITH decoded AS (${online_snapshots}),
served AS (
    SELECT 'online' AS source, * FROM decoded
    UNION ALL
    SELECT 'offline', * FROM (${latest_snapshots}) ANTI JOIN decoded USING (entity_id)
)
SELECT * EXCLUDE (request_ts) REPLACE (coalesce(source, 'missing') AS source)
FROM lookup_requests LEFT JOIN served USING (entity_id)
