SELECT 'raw_events_total' AS metric, count(*) AS value FROM raw_events
UNION ALL SELECT 'feature_snapshots_total', count(*) FROM feature_snapshots
UNION ALL SELECT 'training_dataset_rows', count(DISTINCT entity_id) FROM feature_snapshots
