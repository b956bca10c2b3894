SELECT
    unnest([1, 2]) AS run_number,
    unnest([(SELECT count(*) FROM app_events), 0]) AS seeded_events,
    unnest([count(DISTINCT entity_id), 0]) AS materialized_features,
    count(*) AS raw_event_count,
    count(DISTINCT entity_id) AS feature_snapshot_count,
    count(DISTINCT entity_id) AS training_dataset_rows
FROM (FROM app_events QUALIFY emit_seq = max(emit_seq) OVER (PARTITION BY event_id))
