SELECT * EXCLUDE (write_seq)
FROM (FROM (${entity_features}) UNION ALL BY NAME FROM feature_snapshots)
QUALIFY row_number() OVER (
    PARTITION BY entity_id, as_of_ts, feature_version
    ORDER BY last_active_ts DESC, write_seq DESC NULLS FIRST
) = 1
