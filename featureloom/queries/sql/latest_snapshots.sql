SELECT * EXCLUDE (write_seq) FROM feature_snapshots
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY as_of_ts DESC, write_seq DESC) = 1
