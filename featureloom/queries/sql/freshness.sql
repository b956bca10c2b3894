SELECT
    CASE
        WHEN lag_seconds IS NULL THEN 'unavailable'
        WHEN lag_seconds >= 1800 THEN 'error'
        WHEN lag_seconds >= 300 THEN 'warning'
        ELSE 'ok'
    END AS status,
    *,
    300::BIGINT AS warning_lag_seconds,
    1800::BIGINT AS error_lag_seconds
FROM (
    SELECT
        (SELECT max(event_ts) FROM raw_events) AS raw_event_max_ts,
        (SELECT max(as_of_ts) FROM feature_snapshots) AS feature_max_ts,
        abs(
            (SELECT epoch_us(max(event_ts)) FROM raw_events)
            - (SELECT epoch_us(max(as_of_ts)) FROM feature_snapshots)
        ) / 1e6 AS lag_seconds
)
