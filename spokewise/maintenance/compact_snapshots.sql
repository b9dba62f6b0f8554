SELECT timezone('UTC', ingested_at_utc)::DATE AS ingest_date,
    sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    rows_before - rows_after AS repeats_removed, count(DISTINCT station_id) AS stations,
    sum(num_bikes_available)::BIGINT AS total_bikes
FROM (SELECT *, count(*) AS copies FROM {snapshots_without_nan} GROUP BY ALL)
GROUP BY ingest_date
