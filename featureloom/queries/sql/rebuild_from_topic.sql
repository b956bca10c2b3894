WITH event_rows AS (${last_arrivals})
SELECT * EXCLUDE (last_active_ts)
FROM (${current_snapshots}) JOIN (${lifetime_labels}) USING (entity_id)
