-- The online values that decode.
SELECT
    entity_id,
    try_cast(regexp_replace(doc ->> '$.as_of_ts', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC' AS as_of_ts,
    coalesce(doc ->> '$.feature_version', 'v1') AS feature_version,
    try_cast(doc ->> '$.clicks_1h' AS BIGINT) AS clicks_1h,
    try_cast(doc ->> '$.sessions_24h' AS BIGINT) AS sessions_24h,
    try_cast(doc ->> '$.purchase_value_24h' AS DOUBLE) AS purchase_value_24h,
    try_cast(regexp_replace(doc ->> '$.last_active_ts', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)
        AT TIME ZONE 'UTC' AS last_active_ts,
    try_cast(doc ->> '$.click_to_impression_ratio_24h' AS DOUBLE) AS click_to_impression_ratio_24h,
    doc ->> '$.dominant_category' AS dominant_category,
    coalesce(try_cast(doc ->> '$.dominant_category_share' AS DOUBLE), 0) AS dominant_category_share
FROM (${online_entities})
WHERE json_type(doc, '$.entity_id') = 'VARCHAR'
    AND regexp_full_match(doc ->> '$.as_of_ts', ${iso_time}) AND as_of_ts IS NOT NULL
    AND regexp_full_match(doc ->> '$.last_active_ts', ${iso_time}) AND last_active_ts IS NOT NULL
    AND clicks_1h = try_cast(doc ->> '$.clicks_1h' AS DOUBLE)
    AND sessions_24h = try_cast(doc ->> '$.sessions_24h' AS DOUBLE)
    AND json_type(doc, '$.clicks_1h') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(doc, '$.sessions_24h') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(doc, '$.purchase_value_24h') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(doc, '$.click_to_impression_ratio_24h') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(doc, '$.dominant_category_share'), 'DOUBLE') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND coalesce(json_type(doc, '$.feature_version'), 'VARCHAR') = 'VARCHAR'
    AND coalesce(json_type(doc, '$.dominant_category'), 'NULL') IN ('VARCHAR', 'NULL')
