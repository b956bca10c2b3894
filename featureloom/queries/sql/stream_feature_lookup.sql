SELECT
    date_trunc('hour', request_ts) AS hour_start,
    source,
    count(*) AS requests,
    count(DISTINCT r.entity_id) AS entities,
    min(as_of_ts) AS oldest_as_of_ts
FROM lookup_requests r JOIN (${feature_lookup}) USING (request_id)
WHERE request_ts IS NOT NULL
GROUP BY ALL
