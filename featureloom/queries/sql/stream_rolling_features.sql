WITH seen AS (
    SELECT *, max(event_ts) OVER (PARTITION BY entity_id) AS as_of_ts
    FROM raw_events WHERE entity_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT * EXCLUDE (feature_version, last_active_ts)
FROM (
    SELECT entity_id, as_of_ts, count(*) AS events_24h
    FROM seen WHERE event_ts >= as_of_ts - INTERVAL 24 HOUR GROUP BY ALL
)
JOIN (${snapshots_of_seen}) USING (entity_id, as_of_ts)
