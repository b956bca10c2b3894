WITH marked AS (
    SELECT
        *,
        max(event_ts) OVER () AS as_of_ts,
        event_ts >= as_of_ts - INTERVAL 1 HOUR AS in_hour,
        event_ts >= as_of_ts - INTERVAL 24 HOUR AS in_day
    FROM raw_events
)
SELECT
    product_id, as_of_ts,
    count(*) FILTER (in_hour AND event_type = 'click') AS clicks_1h,
    count(*) FILTER (in_day AND event_type = 'add_to_cart') AS cart_adds_24h,
    count(*) FILTER (in_day AND event_type = 'purchase') AS purchases_24h,
    count(DISTINCT entity_id) FILTER (in_day) AS entities_24h,
    coalesce(round_even(
        sum(try_cast(price AS DECIMAL(36, 10))) FILTER (in_day AND event_type = 'purchase'), 2
    ), 0)::DOUBLE AS purchase_value_24h,
    coalesce(round_even(
        count(*) FILTER (in_day AND event_type = 'click') * 10000
        / nullif(count(*) FILTER (in_day AND event_type = 'page_view'), 0), 0
    ) / 10000, 0) AS click_to_impression_ratio_24h,
    max(event_ts) AS last_active_ts
FROM marked WHERE event_ts IS NOT NULL AND product_id != '' GROUP BY ALL
