SELECT
    event_id,
    count(*) AS copies,
    count(*) - 1 AS surplus,
    count(DISTINCT (
        entity_id, event_type, event_ts, schema_version, session_id, page, product_id, category, price
    )) AS variants,
    min(emit_seq) AS first_emit_seq,
    max(emit_seq) AS last_emit_seq
FROM (${flat_app_events}) GROUP BY event_id HAVING count(*) > 1
