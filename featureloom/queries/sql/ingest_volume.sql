WITH hours AS (
    SELECT hour_start, count(event_id) AS events, count(DISTINCT entity_id) AS entities
    FROM (
        SELECT unnest(generate_series(
            date_trunc('hour', min(ingested_at)), max(ingested_at), INTERVAL 1 HOUR
        )) AS hour_start
        FROM raw_events
    )
    LEFT JOIN raw_events ON date_trunc('hour', ingested_at) = hour_start
    GROUP BY hour_start
)
SELECT *, events / nullif(baseline, 0) AS volume_ratio
FROM (
    SELECT
        *,
        (sum(events) OVER (ORDER BY hour_start))::BIGINT AS total_events,
        avg(events) OVER (
            PARTITION BY hour(hour_start) ORDER BY hour_start
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS baseline
    FROM hours
)
