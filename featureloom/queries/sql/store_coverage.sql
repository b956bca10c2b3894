WITH in_events AS (SELECT entity_id FROM raw_events WHERE entity_id IS NOT NULL),
in_offline AS (SELECT entity_id FROM feature_snapshots),
in_latest_run AS (SELECT entity_id FROM feature_snapshots QUALIFY as_of_ts = max(as_of_ts) OVER ()),
in_online AS (SELECT entity_id FROM (${online_entities})),
flagged AS (
    SELECT
        entity_id,
        entity_id IN (FROM in_events) AS in_events,
        entity_id IN (FROM in_offline) AS in_offline,
        entity_id IN (FROM in_latest_run) AS in_latest_run,
        entity_id IN (FROM in_online) AS in_online
    FROM (FROM in_events UNION FROM in_offline UNION FROM in_online)
)
SELECT * EXCLUDE (entity_id), count(*) AS entities, min(entity_id) AS example_entity
FROM flagged GROUP BY ALL
