WITH runs AS (
    SELECT as_of_ts, max(run_date) AS run_date
    FROM (
        SELECT ingested_at::DATE AS run_date, max(event_ts) OVER (ORDER BY run_date) AS as_of_ts
        FROM raw_events
    )
    GROUP BY as_of_ts
), seen AS (
    FROM raw_events JOIN runs ON ingested_at::DATE <= run_date
    WHERE entity_id IS NOT NULL AND event_ts IS NOT NULL
)
FROM (${snapshots_of_seen}) JOIN runs USING (as_of_ts)
