SELECT * EXCLUDE (write_seq), count(*) OVER same_key AS copies
FROM feature_snapshots
WINDOW same_key AS (PARTITION BY entity_id, as_of_ts, feature_version)
QUALIFY row_number() OVER (same_key ORDER BY last_active_ts DESC, write_seq DESC) = 1
