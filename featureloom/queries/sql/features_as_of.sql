WITH event_rows AS (FROM raw_events),
probes AS (SELECT entity_id, TIMESTAMP '2025-09-10 16:30:00' AS as_of_ts FROM raw_events)
FROM (${snapshots_at_probes})
