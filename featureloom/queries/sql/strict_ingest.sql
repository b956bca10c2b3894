SELECT
    partition_id,
    if(halted_at IS NULL, 'drained', 'halted') AS status,
    halted_at,
    count(*) FILTER (halted_at IS NULL OR message_offset < halted_at) AS accepted,
    count(*) FILTER (message_offset >= halted_at) AS blocked,
    count(reason) AS blocked_invalid
FROM (
    SELECT *, min(message_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_id) AS halted_at
    FROM (${decoded_records})
)
GROUP BY ALL
