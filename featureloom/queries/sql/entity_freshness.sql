SELECT
    entity_id,
    max(event_ts) AS last_event_ts,
    latest_as_of_ts,
    (epoch_us(greatest(last_event_ts, latest_as_of_ts)) - epoch_us(latest_as_of_ts)) / 1e6 AS lag_seconds,
    count(*) FILTER (latest_as_of_ts IS NULL OR event_ts > latest_as_of_ts) AS unseen_events,
    CASE
        WHEN lag_seconds IS NULL THEN 'unavailable'
        WHEN lag_seconds >= 1800 THEN 'error'
        WHEN lag_seconds >= 300 THEN 'warning'
        ELSE 'ok'
    END AS status
FROM raw_events
LEFT JOIN (
    SELECT entity_id, max(as_of_ts) AS latest_as_of_ts FROM feature_snapshots GROUP BY ALL
) USING (entity_id)
WHERE entity_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY entity_id, latest_as_of_ts
