SELECT
    entity_id, row_number() OVER (ORDER BY entity_id)::INT AS check_order, outcome,
    offline_as_of_ts, online_as_of_ts
FROM (${store_pairs}) QUALIFY check_order <= 25
