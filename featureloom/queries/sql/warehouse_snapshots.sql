WITH event_rows AS (${flat_app_events})
SELECT
    * REPLACE (
        strftime(as_of_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS as_of_ts,
        strftime(last_active_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS last_active_ts
    ),
    'feature_materialization_dry_run' AS source
FROM (${current_snapshots})
