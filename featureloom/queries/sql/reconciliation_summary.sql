SELECT
    CASE
        WHEN checked_entities = 0 THEN 'empty'
        WHEN online_entities_found = 0 THEN 'skipped'
        WHEN mismatch_count > 0 THEN 'mismatch'
        ELSE 'ok'
    END AS status,
    *
FROM (
    SELECT
        count(*) AS checked_entities,
        count(online_as_of_ts) AS online_entities_found,
        count(*) FILTER (outcome = 'corrupt') AS undecodable,
        count(*) FILTER (outcome = 'mismatch') AS mismatch_count,
        coalesce(array_to_string(min(entity_id, 5) FILTER (outcome = 'mismatch'), '|'), '')
            AS example_entities
    FROM (${store_pairs})
)
