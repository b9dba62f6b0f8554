WITH polled AS (
    SELECT station_id, ingested_at_utc AS seen FROM station_snapshots
), listed AS (
    SELECT e ->> 'station_id' AS station_id, fetched_at_utc AS seen
    FROM {feed_entries}
    WHERE feed = 'information_feed' AND json_type(e, 'station_id') = 'VARCHAR'
)
SELECT station_id, problem, count(*) AS occurrences,
    min(seen) AS first_seen_utc, max(seen) AS last_seen_utc
FROM (
    SELECT *, 'never_listed' AS problem FROM polled ANTI JOIN listed USING (station_id)
    UNION ALL
    SELECT *, 'never_polled' FROM listed ANTI JOIN polled USING (station_id)
)
GROUP BY ALL
