SELECT
    entity_id,
    array_to_string([
        name FOR name IN json_keys(to_json(offline))
        IF (to_json(offline) -> name) != (to_json(online) -> name)
    ], ',') AS differing,
    offline.clicks_1h AS offline_clicks_1h,
    offline.sessions_24h AS offline_sessions_24h,
    offline.purchase_value_24h AS offline_purchase_value_24h,
    offline.click_to_impression_ratio_24h AS offline_click_to_impression_ratio_24h,
    offline.dominant_category AS offline_dominant_category,
    offline.dominant_category_share AS offline_dominant_category_share,
    online.clicks_1h AS online_clicks_1h,
    online.sessions_24h AS online_sessions_24h,
    online.purchase_value_24h AS online_purchase_value_24h,
    online.click_to_impression_ratio_24h AS online_click_to_impression_ratio_24h,
    online.dominant_category AS online_dominant_category,
    online.dominant_category_share AS online_dominant_category_share
FROM (${store_pairs}) WHERE outcome = 'mismatch'
