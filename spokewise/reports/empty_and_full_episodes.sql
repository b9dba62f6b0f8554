WITH states AS (
    SELECT *,
        CASE WHEN bikes = 0 AND docks > 0 THEN 'empty' WHEN docks = 0 AND bikes > 0 THEN 'full' END
            AS state,
        lead(if(is_step AND bikes > 0 AND docks > 0, ingested_at_utc, NULL)) OVER w AS recovery,
        coalesce(is_step AND state = lag(state) OVER w, false) AS continues
    FROM {readings}
    WINDOW w AS (PARTITION BY station_id ORDER BY ingested_at_utc)
), runs AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY station_id ORDER BY ingested_at_utc)
        AS run
    FROM states
)
SELECT station_id, min(ingested_at_utc) AS started_at_utc, state,
    max(ingested_at_utc) AS last_seen_at_utc, count(*) AS readings,
    max(recovery) AS recovered_at_utc,
    (epoch_us(recovered_at_utc) - epoch_us(started_at_utc)) // 60000000 AS minutes_to_recover
FROM runs
WHERE state IS NOT NULL
GROUP BY station_id, run, state
