WITH event_rows AS (FROM raw_events) FROM (${current_snapshots})
