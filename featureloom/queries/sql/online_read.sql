SELECT
    entity_id,
    CASE
        WHEN as_of_ts IS NOT NULL THEN 'ok'
        WHEN entity_id IN (SELECT entity_id FROM (${online_entities})) THEN 'corrupt'
        ELSE 'missing'
    END AS status,
    o.* EXCLUDE (entity_id)
FROM (SELECT DISTINCT entity_id FROM lookup_requests WHERE entity_id IS NOT NULL)
LEFT JOIN (${online_snapshots}) o USING (entity_id)
