SELECT *, if(invalid + unsupported + blank_fields = 0, 'ok', 'warning') AS status
FROM (
    SELECT date_trunc('hour', broker_ts) AS hour_start, count(*) AS deliveries
    FROM event_messages GROUP BY ALL
)
JOIN (
    SELECT
        date_trunc('hour', broker_ts) AS hour_start,
        count(*) AS records,
        count(reason) AS invalid,
        count(*) FILTER (reason IS NULL AND schema_version NOT IN ('', '1.0.0')) AS unsupported,
        count(*) FILTER (
            reason IS NULL AND '' IN (event_id, entity_id, schema_version, session_id, page)
        ) AS blank_fields,
        count(*) FILTER (reason IS NULL AND broker_ts >= event_ts + INTERVAL 1800 SECOND) AS late
    FROM (${decoded_records}) GROUP BY ALL
) USING (hour_start)
