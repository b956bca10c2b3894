SELECT
    count(*) AS total_events,
    count(DISTINCT entity_id) AS distinct_entities,
    min(event_ts) AS min_event_ts,
    max(event_ts) AS max_event_ts
FROM raw_events
