WITH compared AS (
    SELECT
        event_id, n.entity_id, n.event_ts, o.entity_id AS old_entity_id, o.event_ts AS old_event_ts,
        o.ingested_at IS NULL AS is_new,
        concat_ws(
            ',',
            if(n.entity_id IS DISTINCT FROM o.entity_id, 'entity_id', NULL),
            if(n.event_type IS DISTINCT FROM o.event_type, 'event_type', NULL),
            if(n.event_ts IS DISTINCT FROM o.event_ts, 'event_ts', NULL),
            if(n.schema_version IS DISTINCT FROM o.schema_version, 'schema_version', NULL),
            if(n.session_id IS DISTINCT FROM o.session_id, 'session_id', NULL),
            if(n.page IS DISTINCT FROM o.page, 'page', NULL),
            if(n.product_id IS DISTINCT FROM o.product_id, 'product_id', NULL),
            if(n.category IS DISTINCT FROM o.category, 'category', NULL),
            if(n.price IS DISTINCT FROM o.price, 'price', NULL)
        ) AS changed
    FROM (${last_arrivals}) n LEFT JOIN raw_events o USING (event_id)
)
SELECT
    event_id,
    CASE WHEN is_new THEN 'inserted' WHEN changed = '' THEN 'unchanged' ELSE 'replaced' END AS action,
    if(is_new, '', changed) AS changed_columns,
    entity_id, event_ts, old_entity_id, old_event_ts
FROM compared
