SELECT * EXCLUDE (ingested_at) FROM raw_events
WHERE event_ts >= TIMESTAMP '2025-09-10' AND event_ts < TIMESTAMP '2025-09-14'
