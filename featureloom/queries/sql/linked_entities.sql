WITH RECURSIVE own AS (
    FROM raw_events WHERE entity_id NOT IN ('', 'guest')
), members AS (
    SELECT DISTINCT session_id, entity_id FROM own WHERE session_id != ''
), links AS (
    SELECT DISTINCT a.entity_id AS reached, b.entity_id AS neighbour
    FROM members a JOIN members b USING (session_id)
), reach AS (
    SELECT entity_id, entity_id AS reached FROM own
    UNION
    SELECT entity_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT
    entity_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(events) OVER (PARTITION BY group_id))::BIGINT AS group_events
FROM (SELECT entity_id, min(reached) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT entity_id, count(*) AS events FROM own GROUP BY ALL) USING (entity_id)
