-- Each distinct record of the topic with its flat event, or the reason why it has none.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(message_value) THEN message_value END AS doc
    FROM event_messages
), typed AS (
    SELECT
        *,
        doc ->> '$.event_id' AS event_id,
        doc ->> '$.entity_id' AS entity_id,
        doc ->> '$.event_type' AS event_type,
        CASE WHEN regexp_full_match(doc ->> '$.event_ts', ${iso_time}) THEN
            try_cast(regexp_replace(doc ->> '$.event_ts', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
                AT TIME ZONE 'UTC'
        END AS event_ts,
        coalesce(doc ->> '$.schema_version', '1.0.0') AS schema_version,
        doc ->> '$.metadata.session_id' AS session_id,
        doc ->> '$.metadata.page' AS page,
        doc ->> '$.metadata.product_id' AS product_id,
        doc ->> '$.metadata.category' AS category,
        try_cast(doc ->> '$.metadata.price' AS DOUBLE) AS price,
        coalesce(doc ->> '$.metadata.attributes', '{}') AS attributes_json
    FROM parsed
)
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
    WHEN json_type(doc, '$.event_id') IS DISTINCT FROM 'VARCHAR' THEN 'event_id'
    WHEN json_type(doc, '$.entity_id') IS DISTINCT FROM 'VARCHAR' THEN 'entity_id'
    WHEN coalesce(event_type, '') NOT IN ('page_view', 'click', 'add_to_cart', 'purchase')
        THEN 'event_type'
    WHEN event_ts IS NULL THEN 'event_ts'
    WHEN json_type(doc, '$.schema_version') != 'VARCHAR' THEN 'schema_version'
    WHEN json_type(doc, '$.metadata') IS DISTINCT FROM 'OBJECT' THEN 'metadata'
    WHEN json_type(doc, '$.metadata.session_id') IS DISTINCT FROM 'VARCHAR' THEN 'session_id'
    WHEN json_type(doc, '$.metadata.page') IS DISTINCT FROM 'VARCHAR' THEN 'page'
    WHEN json_type(doc, '$.metadata.product_id') NOT IN ('VARCHAR', 'NULL') THEN 'product_id'
    WHEN json_type(doc, '$.metadata.category') NOT IN ('VARCHAR', 'NULL') THEN 'category'
    WHEN json_type(doc, '$.metadata.price') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
        THEN 'price'
    WHEN json_type(doc, '$.metadata.attributes') != 'OBJECT' THEN 'attributes'
END AS reason
FROM typed
