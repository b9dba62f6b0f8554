WITH expected AS (
    SELECT *, num_bikes_available + num_docks_available AS total,
        round_even(num_bikes_available * 1e4 / nullif(total, 0), 0) / 1e4 AS bike_share,
        round_even(num_docks_available * 1e4 / nullif(total, 0), 0) / 1e4 AS dock_share
    FROM {snapshots_without_nan}
), compared AS (
    SELECT ingested_at_utc,
        total IS DISTINCT FROM total_operational_capacity AS bad_total,
        coalesce(
            abs(bike_share - availability_pct) > 1e-6, bike_share IS DISTINCT FROM availability_pct
        ) OR coalesce(abs(dock_share - dock_pct) > 1e-6, dock_share IS DISTINCT FROM dock_pct)
            AS bad_share,
        is_critically_low_bikes != coalesce(bike_share < 0.1, false)
            OR is_critically_low_docks != coalesce(dock_share < 0.1, false) AS bad_flag
    FROM expected
)
SELECT timezone('UTC', ingested_at_utc)::DATE AS ingest_date, count(*) AS snapshot_rows,
    count(*) FILTER (bad_total) AS wrong_totals,
    count(*) FILTER (bad_share) AS wrong_shares,
    count(*) FILTER (bad_flag) AS wrong_flags,
    count(*) FILTER (bad_total OR bad_share OR bad_flag) AS wrong_rows
FROM compared
GROUP BY ALL
