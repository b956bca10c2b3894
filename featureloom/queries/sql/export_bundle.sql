WITH event_rows AS (${flat_app_events})
SELECT
    unnest(['pubsub_messages', 'raw_event_rows']) AS asset,
    count(*) AS row_count,
    count(DISTINCT entity_id) AS entities,
    min(event_ts) AS min_ts,
    max(event_ts) AS max_ts,
    count(*) - count(category) AS null_categories
FROM event_rows
UNION ALL
SELECT
    'feature_snapshot_rows', count(*), count(*), min(last_active_ts), max(last_active_ts),
    count(*) - count(dominant_category)
FROM (${current_snapshots})
