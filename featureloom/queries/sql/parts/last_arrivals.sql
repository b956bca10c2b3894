-- The last valid message of each event id.
SELECT * FROM (${decoded_records})
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY broker_ts DESC, partition_id DESC, message_offset DESC
) = 1
