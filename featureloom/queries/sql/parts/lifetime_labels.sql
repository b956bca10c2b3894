-- The labels of each entity of event_rows, over all its events.
SELECT
    entity_id,
    (count(*) FILTER (event_type = 'purchase') > 0)::BIGINT AS purchased_24h,
    coalesce(round(sum(try_cast(price AS DECIMAL(36, 10))), 2), 0)::DOUBLE AS purchase_value_24h_label
FROM event_rows WHERE entity_id IS NOT NULL GROUP BY entity_id
