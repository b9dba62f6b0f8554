WITH candidates AS {snapshots_without_nan}, checked AS {faults_of_candidates}
SELECT timezone('UTC', ingested_at_utc)::DATE AS ingest_date, column_name, problem,
    count(*) AS failing_rows, count(DISTINCT station_id) AS stations
FROM (
    SELECT *, unnest(missing) AS column_name, 'missing' AS problem FROM checked
    UNION ALL
    SELECT *, unnest(out_of_range), 'out_of_range' FROM checked
)
GROUP BY ALL
