SELECT
    count(*) AS row_count,
    count(*) FILTER (purchased_24h = 1) AS positive_labels,
    coalesce(round_even(positive_labels * 10000 / nullif(row_count, 0), 0) / 10000, 0) AS label_rate,
    max(as_of_ts) AS as_of_ts
FROM (${export_training_dataset})
