WITH event_rows AS (FROM raw_events),
stored_rows AS (
    SELECT entity_id, as_of_ts, ${compared_values} AS a
    FROM (${compact_snapshots}) WHERE feature_version = 'v1'
), probes AS (
    SELECT entity_id, unnest((SELECT list(DISTINCT as_of_ts) FROM stored_rows)) AS as_of_ts
    FROM (SELECT DISTINCT entity_id FROM raw_events)
), sides AS (
    SELECT *, a IS NOT NULL AND b IS NOT NULL AS is_pair
    FROM stored_rows
    FULL JOIN (
        SELECT entity_id, as_of_ts, ${compared_values} AS b FROM (${snapshots_at_probes})
    ) USING (entity_id, as_of_ts)
)
SELECT
    as_of_ts,
    count(a) AS stored,
    count(b) AS expected,
    count(*) FILTER (a IS NULL) AS missing,
    count(*) FILTER (b IS NULL) AS extra,
    ${difference_counts}
FROM sides GROUP BY as_of_ts
