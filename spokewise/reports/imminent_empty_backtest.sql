WITH readings AS {readings}, followed AS (
    SELECT if(s.change < 0, s.bikes * s.minutes / -s.change, NULL) AS estimate,
        bool_or(later.bikes = 0) AS ran_out
    FROM readings AS s
    JOIN readings AS later ON later.station_id = s.station_id
        AND later.ingested_at_utc > s.ingested_at_utc
        AND later.ingested_at_utc <= s.ingested_at_utc + INTERVAL 30 MINUTES
    WHERE s.is_step AND s.bikes > 0
    GROUP BY s.station_id, s.ingested_at_utc, estimate
)
SELECT
    ['critical', 'high', 'medium', 'none'][
        list_position([estimate <= 5, estimate <= 10, estimate <= 15, true], true)
    ] AS warning,
    count(*) AS cases, count(*) FILTER (ran_out) AS emptied, avg(ran_out::INT) AS empty_rate
FROM followed
GROUP BY ALL
