-- The wording of a read error is free, so cause only says whether there is one.
WITH requests AS (
    SELECT
        coalesce(entity_id IN (SELECT entity_id FROM (${online_snapshots})), false) AS is_online,
        coalesce(entity_id IN (SELECT entity_id FROM feature_snapshots), false) AS is_offline
    FROM lookup_requests
), scenarios AS (
    SELECT *, scenario NOT LIKE 'online%' AS has_online, scenario NOT LIKE 'offline%' AS has_offline
    FROM unnest(['healthy', 'online_empty', 'online_damaged', 'offline_empty', 'offline_damaged']) AS names (scenario)
), answered AS (
    SELECT
        scenario,
        count(*) FILTER (is_online AND has_online) AS online_answers,
        count(*) FILTER (NOT (is_online AND has_online) AND is_offline AND has_offline) AS offline_answers,
        count(is_online) - online_answers - offline_answers AS others
    FROM scenarios LEFT JOIN requests ON true GROUP BY scenario
), judged AS (
    SELECT * REPLACE (
        CASE
            WHEN scenario = 'healthy' THEN status
            WHEN scenario = 'offline_damaged' THEN 'unavailable'
            WHEN scenario = 'offline_empty' OR status = 'empty' THEN 'empty'
            ELSE 'skipped'
        END AS status
    )
    FROM answered, (${reconciliation_summary})
)
SELECT
    scenario, online_answers, offline_answers,
    if(status = 'unavailable', 0, others) AS missing_answers,
    if(status = 'unavailable', others, 0) AS failed_answers,
    status,
    CASE
        WHEN status = 'unavailable' THEN 'offline feature store not ready'
        WHEN status = 'skipped' AND scenario = 'online_damaged' THEN 'unable to read online feature store'
        WHEN status = 'skipped' THEN 'no online feature snapshots found'
    END AS reason,
    scenario LIKE '%damaged' AS cause,
    if(scenario IN ('healthy', 'online_empty'), checked_entities, 0) AS checked_entities,
    if(scenario = 'healthy', online_entities_found, 0) AS online_entities_found,
    if(scenario = 'healthy', mismatch_count, 0) AS mismatch_count
FROM judged
