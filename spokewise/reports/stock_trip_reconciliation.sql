WITH steps AS (
    SELECT station_id, earlier.local::DATE AS local_date, change,
        (
            SELECT count(*) FROM trips
            WHERE start_station_id = station_id
                AND started_at_utc > earlier.ingested_at_utc AND started_at_utc <= ingested_at_utc
        ) AS taken,
        (
            SELECT count(*) FROM trips
            WHERE end_station_id = station_id
                AND ended_at_utc > earlier.ingested_at_utc AND ended_at_utc <= ingested_at_utc
        ) AS docked
    FROM {readings}
    WHERE is_step
)
SELECT station_id, local_date, count(*) AS step_count,
    count(*) FILTER (difference != 0) AS unbalanced_steps,
    sum(taken)::BIGINT AS rentals, sum(docked)::BIGINT AS "returns",
    sum(change)::BIGINT AS bikes_change,
    sum(greatest(difference, 0))::BIGINT AS bikes_added,
    sum(greatest(-difference, 0))::BIGINT AS bikes_removed
FROM (SELECT *, change + taken - docked AS difference FROM steps)
GROUP BY ALL
