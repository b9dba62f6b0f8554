WITH saved AS MATERIALIZED (
    SELECT * REPLACE (date_trunc('second', ingested_at_utc) AS ingested_at_utc)
    FROM {load_validated_snapshots}
), listed AS (
    WITH station_snapshots AS (SELECT * FROM saved)
    SELECT strftime(timezone('UTC', ingested_at_utc), 'snapshot_%Y%m%dT%H%M%SZ') AS snapshot_name, *
    FROM {emptiest_and_fullest_stations}
), refused AS (
    SELECT strftime(timezone('UTC', ingested_at_utc), 'snapshot_%Y%m%dT%H%M%SZ') AS snapshot_name,
        count(*) AS rejects
    FROM {load_rejects}
    GROUP BY ALL
)
SELECT summary.*, coalesce(rejects, 0) AS rejected_rows,
    coalesce(side, 'none') AS side, coalesce(place, 0) AS place,
    station_id, short_name, name, num_bikes_available, total_operational_capacity, availability_pct
FROM {extract_snapshot_folders} AS summary
LEFT JOIN refused USING (snapshot_name)
LEFT JOIN listed USING (snapshot_name)
