WITH event_rows AS (FROM raw_events),
probes AS (SELECT entity_id, request_ts AS as_of_ts FROM lookup_requests)
SELECT
    s.request_id, s.entity_id, s.request_ts, s.as_of_ts,
    s.clicks_1h AS stored_clicks_1h,
    coalesce(f.clicks_1h, 0) AS fresh_clicks_1h,
    s.sessions_24h AS stored_sessions_24h,
    coalesce(f.sessions_24h, 0) AS fresh_sessions_24h,
    s.purchase_value_24h AS stored_purchase_value_24h,
    coalesce(f.purchase_value_24h, 0) AS fresh_purchase_value_24h,
    stored_clicks_1h != fresh_clicks_1h
        OR stored_sessions_24h != fresh_sessions_24h
        OR round_even(stored_purchase_value_24h::DECIMAL(36, 10), 2)::DOUBLE != fresh_purchase_value_24h
        AS skewed
FROM (${point_in_time_features}) s
LEFT JOIN (${snapshots_at_probes}) f ON f.entity_id = s.entity_id AND f.as_of_ts = s.request_ts
WHERE s.as_of_ts IS NOT NULL
