WITH seen AS (
    SELECT station_id, ingested_at_utc AS poll,
        coalesce(max(station_last_reported_utc) + INTERVAL 16 MINUTES <= poll, false) AS stale,
        dense_rank() OVER (ORDER BY poll) AS poll_no
    FROM station_snapshots
    GROUP BY station_id, poll
), numbered AS (
    SELECT *, coalesce(poll_no - lag(poll_no) OVER w - 1, 0) AS missed,
        sum((NOT stale)::INT) OVER w AS run
    FROM seen
    WINDOW w AS (PARTITION BY station_id ORDER BY poll)
)
SELECT station_id, min(poll) AS first_seen_utc, max(poll) AS last_seen_utc,
    count(*) AS polls_seen, sum(missed)::BIGINT AS polls_missed, max(missed) AS longest_absence,
    count(*) FILTER (stale) AS stale_polls, max(run_length)::BIGINT AS longest_stale_run,
    max(poll) = (SELECT max(poll) FROM seen) AS in_latest_poll
FROM (SELECT *, sum(stale::INT) OVER (PARTITION BY station_id, run) AS run_length FROM numbered)
GROUP BY station_id
