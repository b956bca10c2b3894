SELECT
    coalesce(strftime(event_ts, '%Y-%m-%d'), 'unknown') AS event_date,
    count(*) FILTER (complete) AS loaded,
    count(*) FILTER (NOT complete) AS quarantined,
    count(DISTINCT entity_id) FILTER (complete) AS entities,
    min(event_ts) FILTER (complete) AS min_event_ts,
    max(event_ts) FILTER (complete) AS max_event_ts
FROM (
    SELECT *, (
        event_id || entity_id || event_type || event_ts || schema_version || session_id || page
            || attributes_json
    ) IS NOT NULL AS complete
    FROM raw_events
)
GROUP BY ALL
