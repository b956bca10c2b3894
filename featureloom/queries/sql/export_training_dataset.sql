SELECT
    s.* EXCLUDE (last_active_ts),
    coalesce(purchased_24h, 0) AS purchased_24h,
    coalesce(purchase_value_24h_label, 0) AS purchase_value_24h_label
FROM (${latest_snapshots}) s LEFT JOIN (${purchase_labels}) USING (entity_id)
