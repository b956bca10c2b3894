-- One snapshot for each row of probes(entity_id, as_of_ts) that has one of event_rows by then.
WITH seen AS (
    SELECT p.entity_id, p.as_of_ts, e.event_type, e.event_ts, e.session_id, e.category, e.price
    FROM (SELECT DISTINCT entity_id, as_of_ts FROM probes) p
    JOIN event_rows e ON e.entity_id = p.entity_id AND e.event_ts <= p.as_of_ts
)
FROM (${snapshots_of_seen})
