SELECT
    'features:' || entity_id AS store_key,
    entity_id,
    CASE
        WHEN outcome IN ('missing', 'corrupt') THEN outcome
        WHEN online_as_of_ts < offline_as_of_ts THEN 'stale'
        WHEN online_as_of_ts = offline_as_of_ts AND outcome = 'mismatch' THEN 'drifted'
    END AS reason,
    offline_as_of_ts AS as_of_ts,
    online_as_of_ts AS old_as_of_ts
FROM (${store_pairs}) WHERE reason IS NOT NULL
