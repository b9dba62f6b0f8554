WITH steps AS (
    SELECT *, ingested_at_utc
        > (SELECT max(ingested_at_utc) FROM station_snapshots) - INTERVAL 24 HOURS AS is_scored
    FROM {readings}
    WHERE is_step
), baselines AS (
    SELECT station_id, count(*) AS n, avg(change) AS mean, stddev_samp(change) AS spread
    FROM steps
    WHERE NOT is_scored
    GROUP BY ALL
)
SELECT station_id, ingested_at_utc, change AS bikes_change, coalesce(n, 0) AS baseline_steps,
    CASE WHEN n >= 2 THEN (change - mean) / greatest(1, spread) END AS score,
    coalesce(abs(round(score, 6)) > 3, false) AS is_anomaly
FROM steps LEFT JOIN baselines USING (station_id)
WHERE is_scored
