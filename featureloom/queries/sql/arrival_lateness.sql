SELECT
    event_ts::DATE AS event_date,
    count(*) AS events,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay >= 300) AS late_5m,
    count(*) FILTER (delay >= 1800) AS late_30m,
    count(*) FILTER (delay >= 86400) AS late_24h,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_seconds,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (SELECT event_ts, (epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 AS delay FROM raw_events)
WHERE event_ts IS NOT NULL
GROUP BY ALL
