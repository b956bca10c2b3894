SELECT
    r.*, s.* EXCLUDE (write_seq, entity_id),
    (epoch_us(request_ts) - epoch_us(as_of_ts)) / 1e6 AS age_seconds
FROM lookup_requests r
LEFT JOIN feature_snapshots s ON s.entity_id = r.entity_id AND s.as_of_ts <= r.request_ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY as_of_ts DESC, write_seq DESC) = 1
