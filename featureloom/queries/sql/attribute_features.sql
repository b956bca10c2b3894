WITH kept AS (
    FROM (${flat_app_events}) QUALIFY emit_seq = max(emit_seq) OVER (PARTITION BY event_id)
), counted AS (
    SELECT
        entity_id, attribute, attributes_json ->> attribute AS value,
        count(*) AS n, min(event_ts) AS first_ts
    FROM (SELECT *, unnest(['device', 'region']) AS attribute FROM kept)
    WHERE event_ts >= (SELECT max(event_ts) FROM kept) - INTERVAL 24 HOUR
        AND json_type(attributes_json, attribute) = 'VARCHAR'
    GROUP BY ALL
)
SELECT
    entity_id, attribute,
    sum(n)::BIGINT AS events,
    count(*) AS distinct_values,
    first(value ORDER BY n DESC, first_ts, value) AS dominant_value,
    round_even(max(n) * 10000 / sum(n), 0) / 10000 AS share
FROM counted GROUP BY ALL
