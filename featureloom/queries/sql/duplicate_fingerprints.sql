SELECT
    min(event_id) AS first_event_id,
    entity_id, event_type, event_ts, session_id, coalesce(product_id, '') AS product_id,
    count(*) AS copies,
    count(*) - 1 AS surplus
FROM raw_events GROUP BY ALL HAVING count(*) > 1
