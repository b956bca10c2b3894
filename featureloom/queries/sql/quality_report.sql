SELECT
    e.total_events, e.distinct_entities, e.max_event_ts,
    h.total_feature_snapshots, h.latest_as_of_ts, h.latest_snapshot_entities,
    v.status AS validation_status,
    v.potential_duplicate_event_count,
    null_event_id_count + null_entity_id_count + null_event_type_count + null_event_ts_count
        + null_schema_version_count + null_session_id_count + null_page_count AS missing_field_count,
    c.status AS compatibility_status, c.incompatible_event_count,
    f.status AS freshness_status, f.lag_seconds,
    r.status AS reconciliation_status, r.checked_entities, r.online_entities_found, r.mismatch_count
FROM (${event_summary}) e
POSITIONAL JOIN (${feature_summary}) h
POSITIONAL JOIN (${validation_summary}) v
POSITIONAL JOIN (${schema_compatibility}) c
POSITIONAL JOIN (${freshness}) f
POSITIONAL JOIN (${reconciliation_summary}) r
