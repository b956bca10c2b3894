-- Each request stands in for an entity, so that it gets a snapshot of its own.
WITH arrived AS (
    SELECT request_id AS entity_id, e.* EXCLUDE (entity_id)
    FROM lookup_requests r JOIN raw_events e ON e.entity_id = r.entity_id AND ingested_at <= request_ts
    WHERE event_ts IS NOT NULL
), seen AS (
    SELECT *, max(event_ts) OVER (PARTITION BY entity_id) AS as_of_ts FROM arrived
), answers AS (
    SELECT entity_id AS request_id, * EXCLUDE (entity_id, feature_version, last_active_ts)
    FROM (
        SELECT entity_id, as_of_ts, count(*) AS events_24h
        FROM seen WHERE event_ts >= as_of_ts - INTERVAL 24 HOUR GROUP BY ALL
    )
    JOIN (${snapshots_of_seen}) USING (entity_id, as_of_ts)
)
SELECT r.*, if(as_of_ts IS NULL, 'missing', 'online') AS source, answers.* EXCLUDE (request_id)
FROM lookup_requests r LEFT JOIN answers USING (request_id)
WHERE request_ts IS NOT NULL
