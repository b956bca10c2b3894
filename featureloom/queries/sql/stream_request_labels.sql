WITH probes AS (SELECT request_id, entity_id, request_ts AS probe_ts FROM lookup_requests)
SELECT
    request_id, entity_id, probe_ts AS request_ts, purchases,
    purchase_value_next_24h AS purchase_value, first_purchase_ts
FROM probes JOIN (${next_day_purchases}) USING (entity_id, probe_ts)
