WITH event_rows AS (
    SELECT
        user_id AS entity_id,
        CASE event_type WHEN 'view' THEN 'page_view' ELSE nullif(event_type, 'page_view') END
            AS event_type,
        ts AS event_ts, NULL AS session_id, events.event_type AS category, value AS price
    FROM events
)
SELECT
    entity_id AS user_id, as_of_ts, clicks_1h, purchase_value_24h, click_to_impression_ratio_24h,
    last_active_ts, dominant_category AS dominant_type, dominant_category_share AS dominant_type_share
FROM (${current_snapshots})
