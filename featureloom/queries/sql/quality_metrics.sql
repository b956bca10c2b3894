WITH sections AS (
    SELECT 'raw_events' AS section, to_json(s) AS fields FROM (${event_summary}) s
    UNION ALL SELECT 'features', to_json(s) FROM (${feature_summary}) s
    UNION ALL SELECT 'validations', to_json(s) FROM (${validation_summary}) s
    UNION ALL SELECT 'schema_compatibility', to_json(s) FROM (${schema_compatibility}) s
    UNION ALL SELECT 'freshness', to_json(s) FROM (${freshness}) s
    UNION ALL SELECT 'reconciliation', to_json(s) FROM (${reconciliation_summary}) s
)
SELECT section, metric, (fields ->> metric)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(fields)) AS metric FROM sections)
WHERE json_type(fields, metric) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
