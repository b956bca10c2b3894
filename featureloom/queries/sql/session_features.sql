SELECT
    *,
    (epoch_us(start_ts) - epoch_us(
        lag(start_ts) OVER (PARTITION BY entity_id ORDER BY start_ts, session_id)
    )) / 1e6 AS seconds_since_previous
FROM (
    SELECT
        entity_id, session_id,
        min(event_ts) AS start_ts,
        max(event_ts) AS end_ts,
        count(*) AS events,
        count(*) FILTER (event_type = 'click') AS clicks,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        coalesce(round_even(
            sum(try_cast(price AS DECIMAL(36, 10))) FILTER (event_type = 'purchase'), 2
        ), 0)::DOUBLE AS purchase_value,
        first(page ORDER BY event_ts, event_id) AS entry_page
    FROM raw_events
    WHERE entity_id IS NOT NULL AND session_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
