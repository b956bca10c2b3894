WITH objects AS (
    SELECT
        broker_ts, doc,
        if(json_type(doc, '$.schema_version') != 'VARCHAR', '(invalid)', schema_version) AS version,
        count(*) OVER (PARTITION BY version) AS objects
    FROM (${decoded_records}) WHERE json_type(doc) = 'OBJECT'
), levels AS (
    SELECT
        *,
        unnest(['event', 'metadata', 'attributes']) AS level,
        unnest(json_extract(doc, ['$', '$.metadata', '$.metadata.attributes'])) AS body
    FROM objects
), fields AS (
    SELECT *, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM levels WHERE json_type(body) = 'OBJECT'
)
SELECT
    version AS schema_version, level, field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records,
    count(*) / max(objects) AS share,
    min(broker_ts) AS first_seen
FROM fields GROUP BY ALL
