SELECT
    partition_id, message_offset,
    if(reason IS NULL, event_id, NULL) AS event_id,
    if(reason IS NULL, schema_version, NULL) AS schema_version,
    CASE
        WHEN reason IS NOT NULL THEN 'invalid'
        WHEN schema_version = '1.0.0' THEN 'accepted'
        ELSE 'unsupported_version'
    END AS outcome
FROM (${decoded_records})
