-- Each entity's latest snapshot beside its online value, and how the two compare.
SELECT *, CASE
    WHEN entity_id NOT IN (SELECT entity_id FROM (${online_entities})) THEN 'missing'
    WHEN online_as_of_ts IS NULL THEN 'corrupt'
    WHEN offline IS DISTINCT FROM online THEN 'mismatch'
    ELSE 'match'
END AS outcome
FROM (
    SELECT entity_id, as_of_ts AS offline_as_of_ts, ${compared_values} AS offline
    FROM (${latest_snapshots})
)
LEFT JOIN (
    SELECT entity_id, as_of_ts AS online_as_of_ts, ${compared_values} AS online
    FROM (${online_snapshots})
) USING (entity_id)
