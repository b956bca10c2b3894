WITH written AS (
    SELECT
        'features:' || entity_id AS store_key, ${snapshot_json} AS store_value, true AS published,
        * EXCLUDE (entity_id)
    FROM (${entity_features})
)
FROM written
UNION ALL BY NAME
SELECT *, false AS published FROM online_features ANTI JOIN written USING (store_key)
