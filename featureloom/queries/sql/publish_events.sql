SELECT
    emit_seq,
    entity_id AS message_key,
    to_json(struct_pack(
        event_id, entity_id, event_type,
        event_ts := strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%fZ'),
        schema_version,
        metadata := struct_pack(
            session_id, page, product_id, category, price, attributes := attributes_json::JSON
        )
    ))::VARCHAR AS message_value,
    event_id, event_type, event_ts, page, category, price
FROM (SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM (${flat_app_events}))
