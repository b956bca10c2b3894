WITH marked AS (
    SELECT *, event_ts >= (SELECT max(event_ts) FROM raw_events) - to_hours(window_hours) AS inside
    FROM (SELECT *, unnest([1, 24, 168]) AS window_hours FROM raw_events)
    WHERE entity_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT
    entity_id, window_hours,
    count(*) FILTER (inside) AS events,
    count(*) FILTER (inside AND event_type = 'page_view') AS page_views,
    count(*) FILTER (inside AND event_type = 'click') AS clicks,
    count(*) FILTER (inside AND event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (inside AND event_type = 'purchase') AS purchases,
    count(DISTINCT session_id) FILTER (inside) AS sessions,
    coalesce(round_even(
        sum(try_cast(price AS DECIMAL(36, 10))) FILTER (inside AND event_type = 'purchase'), 2
    ), 0)::DOUBLE AS purchase_value,
    coalesce(round_even(clicks * 10000 / nullif(page_views, 0), 0) / 10000, 0) AS click_ratio
FROM marked GROUP BY entity_id, window_hours
