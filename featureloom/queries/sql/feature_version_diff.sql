WITH versions AS (
    SELECT entity_id, as_of_ts, feature_version, ${compared_values} AS a FROM (${compact_snapshots})
)
SELECT as_of_ts, feature_version, count(*) AS entities, count(is_pair) AS paired, ${difference_counts}
FROM versions
LEFT JOIN (
    SELECT entity_id, as_of_ts, a AS b, true AS is_pair FROM versions WHERE feature_version = 'v1'
) USING (entity_id, as_of_ts)
WHERE feature_version != 'v1'
GROUP BY ALL
