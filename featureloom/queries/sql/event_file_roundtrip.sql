SELECT * EXCLUDE (emit_seq) REPLACE (CASE WHEN isfinite(price) THEN price END AS price)
FROM (${flat_app_events})
