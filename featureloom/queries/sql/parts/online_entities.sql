-- The entities that have a key in the online store, with the value if that is JSON.
SELECT store_key[10:] AS entity_id, CASE WHEN json_valid(store_value) THEN store_value END AS doc
FROM online_features WHERE starts_with(store_key, 'features:')
