WITH steps AS (
    SELECT
        CASE
            WHEN hour(local) IN (7, 8, 9) THEN 'morning_rush'
            WHEN hour(local) IN (18, 19, 20) THEN 'evening_rush'
            ELSE 'off_peak'
        END AS time_period,
        list_transform([[earlier.bikes, earlier.docks], [bikes, docks]], lambda s: CASE
            WHEN s[1] + s[2] = 0 THEN 4
            WHEN s[1] = 0 THEN 1
            WHEN 10 * s[1] < s[1] + s[2] THEN 2
            WHEN 10 * s[2] < s[1] + s[2] THEN 3
            ELSE 4
        END::BIGINT) AS ranks
    FROM {readings}
    WHERE is_step
)
SELECT time_period, ranks[1] AS from_rank, ranks[2] AS to_rank, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY time_period, from_rank) AS probability
FROM steps
GROUP BY time_period, from_rank, to_rank
