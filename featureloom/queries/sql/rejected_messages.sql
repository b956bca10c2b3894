SELECT partition_id, message_offset, message_key, message_value, reason
FROM (${decoded_records}) WHERE reason IS NOT NULL
