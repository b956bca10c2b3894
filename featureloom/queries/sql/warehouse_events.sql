SELECT
    * REPLACE (strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_ts),
    'pubsub_dry_run' AS source
FROM (${flat_app_events})
