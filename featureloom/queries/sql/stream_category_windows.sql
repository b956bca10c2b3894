SELECT
    category,
    time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(earlier) AS window_start,
    count(*) AS events,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(round_even(
        sum(try_cast(price AS DECIMAL(36, 10))) FILTER (event_type = 'purchase'), 2
    ), 0)::DOUBLE AS purchase_value
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM raw_events)
WHERE category IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
