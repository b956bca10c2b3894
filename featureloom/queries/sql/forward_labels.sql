WITH probes AS (SELECT entity_id, as_of_ts AS probe_ts FROM feature_snapshots)
SELECT
    entity_id, probe_ts AS as_of_ts, purchases, purchased_next_24h, purchase_value_next_24h,
    coalesce(probe_ts + INTERVAL 24 HOUR <= (SELECT max(event_ts) FROM raw_events), false)
        AS window_complete
FROM (${next_day_purchases})
