SELECT
    partition_id, message_offset, event_id, entity_id, event_type, event_ts, schema_version,
    session_id, page, product_id, category, price, attributes_json
FROM (${decoded_records}) WHERE reason IS NULL
