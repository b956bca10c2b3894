-- One snapshot for each entity_id and as_of_ts in seen, which lists the events known at that time.
WITH recent AS (
    FROM seen WHERE event_ts >= as_of_ts - INTERVAL 24 HOUR
), totals AS (
    SELECT
        entity_id, as_of_ts,
        count(*) FILTER (event_type = 'click' AND event_ts >= as_of_ts - INTERVAL 1 HOUR) AS clicks_1h,
        count(DISTINCT session_id) AS sessions,
        sum(try_cast(price AS DECIMAL(36, 10))) FILTER (event_type = 'purchase') AS spend,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(category) AS categorised
    FROM recent GROUP BY ALL
), leaders AS (
    SELECT entity_id, as_of_ts, category, count(*) AS leads_with
    FROM recent WHERE category IS NOT NULL GROUP BY entity_id, as_of_ts, category
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, as_of_ts ORDER BY count(*) DESC, min(event_ts), category
    ) = 1
)
SELECT
    entity_id, as_of_ts, 'v1' AS feature_version,
    coalesce(clicks_1h, 0) AS clicks_1h,
    coalesce(sessions, 0) AS sessions_24h,
    coalesce(round_even(spend * 100, 0)::DOUBLE / 100, 0) AS purchase_value_24h,
    last_active_ts,
    coalesce(round_even(clicks * 10000 / nullif(page_views, 0), 0) / 10000, 0)
        AS click_to_impression_ratio_24h,
    category AS dominant_category,
    coalesce(round_even(leads_with * 10000 / categorised, 0) / 10000, 0) AS dominant_category_share
FROM (SELECT entity_id, as_of_ts, max(event_ts) AS last_active_ts FROM seen GROUP BY ALL)
LEFT JOIN totals USING (entity_id, as_of_ts)
LEFT JOIN leaders USING (entity_id, as_of_ts)
