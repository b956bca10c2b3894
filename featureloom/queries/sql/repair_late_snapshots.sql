WITH event_rows AS (FROM raw_events),
stored_rows AS (
    SELECT entity_id, as_of_ts, last_active_ts AS stored_active_ts, ${compared_values} AS stored_values
    FROM (${compact_snapshots}) WHERE feature_version = 'v1'
), probes AS (
    SELECT s.*, count(*) AS late_events
    FROM stored_rows s JOIN raw_events e USING (entity_id)
    WHERE event_ts BETWEEN as_of_ts - INTERVAL 24 HOUR AND as_of_ts AND ingested_at > as_of_ts
    GROUP BY ALL
)
SELECT
    * EXCLUDE (stored_active_ts, stored_values),
    last_active_ts != stored_active_ts OR ${compared_values} IS DISTINCT FROM stored_values AS changed
FROM (${snapshots_at_probes}) JOIN probes USING (entity_id, as_of_ts)
