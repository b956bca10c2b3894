SELECT
    ingest_date, schema_version,
    schema_version = '1.0.0' AS supported,
    count(*) AS events,
    count(DISTINCT entity_id) AS entities,
    count(*) / sum(count(*)) OVER (PARTITION BY ingest_date) AS share,
    min(min(ingested_at)) OVER (PARTITION BY schema_version) AS first_ingested_at
FROM (SELECT *, ingested_at::DATE AS ingest_date FROM raw_events WHERE schema_version != '')
GROUP BY ingest_date, schema_version
