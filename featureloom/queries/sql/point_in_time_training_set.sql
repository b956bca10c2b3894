WITH probes AS (SELECT entity_id, request_ts AS probe_ts FROM lookup_requests)
SELECT f.* EXCLUDE (last_active_ts, age_seconds), purchased_next_24h, purchase_value_next_24h
FROM (${point_in_time_features}) f
JOIN (${next_day_purchases}) l ON l.entity_id = f.entity_id AND l.probe_ts = f.request_ts
WHERE as_of_ts IS NOT NULL
    AND request_ts + INTERVAL 24 HOUR <= (SELECT max(event_ts) FROM raw_events)
