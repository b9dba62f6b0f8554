SELECT timezone('UTC', ingested_at_utc)::DATE AS ingest_date,
    count(*) AS rows_before, count(DISTINCT ingested_at_utc) AS polls,
    ingest_date < max(ingest_date) OVER () - 90 AS expired,
    if(expired, 0, rows_before) AS rows_after
FROM station_snapshots
GROUP BY ingest_date
