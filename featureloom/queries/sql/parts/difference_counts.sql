count(*) FILTER (is_pair AND a IS DISTINCT FROM b) AS differing,
count(*) FILTER (a.clicks_1h != b.clicks_1h) AS clicks_diffs,
count(*) FILTER (a.sessions_24h != b.sessions_24h) AS sessions_diffs,
count(*) FILTER (a.purchase_value_24h != b.purchase_value_24h) AS value_diffs,
count(*) FILTER (a.click_to_impression_ratio_24h != b.click_to_impression_ratio_24h) AS ratio_diffs,
count(*) FILTER (is_pair AND a.dominant_category IS DISTINCT FROM b.dominant_category) AS category_diffs,
count(*) FILTER (a.dominant_category_share != b.dominant_category_share) AS share_diffs
