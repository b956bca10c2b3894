SELECT 'features:' || entity_id AS store_key, ${snapshot_json} AS store_value, * EXCLUDE (write_seq)
FROM feature_snapshots QUALIFY write_seq = max(write_seq) OVER (PARTITION BY entity_id)
