WITH records AS (
    SELECT
        *,
        count(message_key) OVER (PARTITION BY partition_id, message_key) AS key_records
    FROM (SELECT *, count(*) AS copies FROM event_messages GROUP BY ALL)
)
SELECT
    partition_id,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS records,
    min(message_offset) AS first_offset,
    max(message_offset) AS last_offset,
    max(broker_ts) AS last_broker_ts,
    coalesce(sum(strlen(message_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(message_key) AS keyless,
    count(DISTINCT message_key) AS distinct_keys,
    first(message_key ORDER BY key_records DESC, message_key) AS top_key,
    max(key_records) AS top_key_records
FROM records GROUP BY partition_id
