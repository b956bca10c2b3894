WITH arrived AS (${last_arrivals})
SELECT
    event_id, entity_id, event_type, event_ts, schema_version,
    session_id, page, product_id, category, price, attributes_json, 'topic' AS origin
FROM arrived
UNION ALL
SELECT * EXCLUDE (ingested_at), 'store' FROM raw_events ANTI JOIN arrived USING (event_id)
