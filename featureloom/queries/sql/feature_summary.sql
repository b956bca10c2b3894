SELECT
    count(*) AS total_feature_snapshots,
    count(DISTINCT entity_id) AS distinct_entities,
    max(as_of_ts) AS latest_as_of_ts,
    count(*) FILTER (is_latest) AS latest_snapshot_entities,
    count(DISTINCT entity_id) FILTER (is_latest) AS latest_distinct_entities
FROM (SELECT *, as_of_ts = max(as_of_ts) OVER () AS is_latest FROM feature_snapshots)
