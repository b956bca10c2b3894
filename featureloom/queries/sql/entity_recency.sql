WITH ages AS (
    SELECT *, max(event_ts) OVER () AS as_of_ts, (epoch_us(as_of_ts) - epoch_us(event_ts)) / 1e6 AS age
    FROM raw_events
)
SELECT
    entity_id, as_of_ts,
    min(event_ts) AS first_active_ts,
    max(event_ts) AS last_active_ts,
    min(age) AS recency_seconds,
    min(age) FILTER (event_type = 'click') AS click_recency_seconds,
    min(age) FILTER (event_type = 'add_to_cart') AS cart_recency_seconds,
    min(age) FILTER (event_type = 'purchase') AS purchase_recency_seconds
FROM ages WHERE entity_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
