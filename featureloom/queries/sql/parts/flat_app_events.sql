-- The application events with their metadata lifted to columns.
SELECT
    emit_seq, event_id, entity_id, event_type, event_ts, schema_version,
    metadata.session_id, metadata.page, metadata.product_id, metadata.category, metadata.price,
    CASE
        WHEN NOT coalesce(json_valid(metadata.attributes), false) THEN '{}'
        WHEN json_type(metadata.attributes) = 'OBJECT' THEN metadata.attributes
        ELSE '{}'
    END AS attributes_json
FROM app_events
