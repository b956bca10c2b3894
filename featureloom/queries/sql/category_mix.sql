SELECT
    entity_id, category, events, first_ts,
    round_even(events * 10000 / total, 0) / 10000 AS share,
    row_number() OVER (PARTITION BY entity_id ORDER BY events DESC, first_ts, category)::INT
        AS category_rank
FROM (
    SELECT
        entity_id, category, count(*) AS events, min(event_ts) AS first_ts,
        sum(count(*)) OVER (PARTITION BY entity_id) AS total
    FROM raw_events
    WHERE entity_id IS NOT NULL AND category IS NOT NULL
        AND event_ts >= (SELECT max(event_ts) FROM raw_events) - INTERVAL 24 HOUR
    GROUP BY entity_id, category
)
