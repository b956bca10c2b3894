WITH event_rows AS (FROM raw_events),
probes AS (
    SELECT entity_id, unnest((
        SELECT generate_series(date_trunc('hour', min(event_ts)), max(event_ts), INTERVAL 1 HOUR)
        FROM raw_events
    )) AS as_of_ts
    FROM (SELECT DISTINCT entity_id FROM raw_events)
)
FROM (${snapshots_at_probes}) WHERE last_active_ts >= as_of_ts - INTERVAL 24 HOUR
