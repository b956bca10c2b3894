WITH numbered AS (
    SELECT
        *,
        struct_pack(
            clicks_1h, sessions_24h, purchase_value_24h, click_to_impression_ratio_24h,
            dominant_category, dominant_category_share
        ) AS features,
        row_number() OVER (PARTITION BY entity_id, feature_version ORDER BY as_of_ts)
            - row_number() OVER (PARTITION BY entity_id, feature_version, features ORDER BY as_of_ts)
            AS island
    FROM (${compact_snapshots})
), ranges AS (
    SELECT entity_id, feature_version, features, island, min(as_of_ts) AS valid_from, count(*) AS snapshots
    FROM numbered GROUP BY ALL
)
SELECT
    entity_id, feature_version, valid_from,
    lead(valid_from) OVER (PARTITION BY entity_id, feature_version ORDER BY valid_from) AS valid_to,
    snapshots, features.*
FROM ranges
