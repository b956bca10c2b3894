SELECT
    entity_id,
    event_ts::DATE AS event_date,
    count(*) AS events,
    count(*) FILTER (ingested_at::DATE > event_ts::DATE) AS late_events,
    count(*) FILTER (event_type = 'click') AS clicks,
    coalesce(round_even(
        sum(try_cast(price AS DECIMAL(36, 10))) FILTER (event_type = 'purchase'), 2
    ), 0)::DOUBLE AS purchase_value,
    max(ingested_at) AS last_ingested_at
FROM raw_events WHERE entity_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
