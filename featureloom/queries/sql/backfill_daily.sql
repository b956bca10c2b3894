WITH event_rows AS (FROM raw_events),
probes AS (
    SELECT entity_id, unnest((
        SELECT generate_series(min(event_ts)::DATE::TIMESTAMP, max(event_ts), INTERVAL 1 DAY)
        FROM raw_events
    )) AS as_of_ts
    FROM (SELECT DISTINCT entity_id FROM raw_events)
)
FROM (${snapshots_at_probes})
