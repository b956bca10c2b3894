-- The purchases in the 24 hours after each distinct row of probes(entity_id, probe_ts).
SELECT
    p.entity_id, p.probe_ts,
    count(e.event_id) AS purchases,
    (count(e.event_id) > 0)::BIGINT AS purchased_next_24h,
    coalesce(round(sum(try_cast(e.price AS DECIMAL(36, 10))), 2), 0)::DOUBLE AS purchase_value_next_24h,
    min(e.event_ts) AS first_purchase_ts
FROM (SELECT DISTINCT entity_id, probe_ts FROM probes) p
LEFT JOIN (FROM raw_events WHERE event_type = 'purchase') e
    ON e.entity_id = p.entity_id
    AND e.event_ts > p.probe_ts AND e.event_ts <= p.probe_ts + INTERVAL 24 HOUR
GROUP BY ALL
