WITH documents AS (
    SELECT *, trunc((epoch_us(landed_at_utc) - epoch_us(fetched_at_utc)) / 1e6)::BIGINT AS delay,
        EXISTS (
            SELECT 1 FROM status_feed AS other
            WHERE other.group_id = d.group_id AND other.fetched_at_utc > d.fetched_at_utc
                AND other.landed_at_utc < d.landed_at_utc
        ) AS overtaken
    FROM status_feed AS d
)
SELECT to_timestamp(floor(epoch(fetched_at_utc) / 3600) * 3600) AS fetch_hour_utc,
    count(*) AS documents,
    count(*) - count(DISTINCT (group_id, fetched_at_utc)) AS redeliveries,
    count(*) FILTER (overtaken) AS out_of_order,
    count(*) FILTER (delay > 1800) AS late,
    max(delay) AS max_delay_seconds
FROM documents
GROUP BY ALL
