WITH numbers AS (
    SELECT as_of_ts, feature, CASE WHEN isfinite(cell) THEN cell END AS value
    FROM (FROM (${compact_snapshots}) WHERE feature_version = 'v1')
    UNPIVOT (cell FOR feature IN (
        clicks_1h, sessions_24h, purchase_value_24h, click_to_impression_ratio_24h,
        dominant_category_share
    ))
), bins AS (
    SELECT
        as_of_ts, feature, bin,
        count(value) AS entities,
        avg(value) AS mean,
        (count(value) FILTER (
            bin = len([cut FOR cut IN [0, 0.25, 0.5, 1, 2, 5, 20, 100, 1000] IF value > cut])
        ) + 1) / (count(value) + 10) AS p
    FROM (SELECT *, unnest(range(10)) AS bin FROM numbers)
    GROUP BY ALL
), paired AS (
    SELECT
        *,
        lag(as_of_ts) OVER runs AS previous_as_of_ts,
        lag(mean) OVER runs AS previous_mean,
        lag(p) OVER runs AS q
    FROM bins WINDOW runs AS (PARTITION BY feature, bin ORDER BY as_of_ts)
)
SELECT
    as_of_ts, feature, previous_as_of_ts, entities,
    min(mean) AS mean, min(previous_mean) AS previous_mean, sum((p - q) * ln(p / q)) AS psi
FROM paired WHERE previous_as_of_ts IS NOT NULL GROUP BY ALL
