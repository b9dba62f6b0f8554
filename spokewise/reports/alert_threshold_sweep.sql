WITH judged AS (
    SELECT *, local::DATE AS local_date,
        100 * bikes < threshold_percent * (bikes + docks) AS few_bikes,
        100 * docks < threshold_percent * (bikes + docks) AS few_docks,
        sum((few_bikes OR few_docks)::INT) OVER (PARTITION BY threshold_percent, ingested_at_utc)
            AS in_poll
    FROM (SELECT *, unnest([5, 10, 15, 20, 25])::BIGINT AS threshold_percent FROM {readings})
)
SELECT threshold_percent, local_date, count(*) AS readings,
    count(*) FILTER (few_bikes) AS bike_alerts, count(*) FILTER (few_docks) AS dock_alerts,
    count(DISTINCT station_id) FILTER (few_bikes OR few_docks) AS alerted_stations,
    max(in_poll)::BIGINT AS peak_alerts
FROM judged
GROUP BY ALL
