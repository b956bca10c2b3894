WITH event_rows AS (FROM raw_events),
probes AS (SELECT event_id, entity_id, event_ts AS as_of_ts FROM raw_events)
SELECT * EXCLUDE (feature_version, last_active_ts) RENAME (as_of_ts AS event_ts)
FROM probes JOIN (${snapshots_at_probes}) USING (entity_id, as_of_ts)
