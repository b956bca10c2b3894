-- One snapshot for each entity of event_rows, as of their newest time.
WITH probes AS (
    SELECT entity_id, (SELECT max(event_ts) FROM event_rows) AS as_of_ts FROM event_rows
)
FROM (${snapshots_at_probes})
