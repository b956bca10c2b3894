SELECT event_id, entity_id, event_type, event_ts, category, price, partition_id, message_offset
FROM (${last_arrivals})
