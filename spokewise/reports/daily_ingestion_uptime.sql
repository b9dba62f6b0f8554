WITH polled AS (
    SELECT floor(epoch(ingested_at_utc) / 3600)::BIGINT AS hour_no,
        count(DISTINCT ingested_at_utc) AS polls, count(DISTINCT station_id) AS stations
    FROM station_snapshots
    GROUP BY ALL
), hours AS (
    SELECT polls, timezone('America/Mexico_City', to_timestamp(hour_no * 3600))::DATE AS local_date,
        10 * stations >= 9 * max(stations) OVER (PARTITION BY local_date) AS covered
    FROM (SELECT unnest(range(min(hour_no), max(hour_no))) AS hour_no FROM polled)
    LEFT JOIN polled USING (hour_no)
)
SELECT local_date, count(*) AS total_hours,
    count(*) FILTER (polls IS NULL) AS silent_hours,
    count(*) FILTER (polls = 1) AS gap_hours,
    count(*) FILTER (polls > 1 AND NOT covered) AS low_coverage_hours,
    count(*) FILTER (polls > 1 AND covered) AS healthy_hours,
    healthy_hours / total_hours AS uptime
FROM hours
GROUP BY local_date
