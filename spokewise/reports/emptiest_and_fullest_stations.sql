WITH listed AS (
    SELECT DISTINCT ingested_at_utc, station_id, short_name, name, num_bikes_available,
        total_operational_capacity, availability_pct
    FROM station_snapshots
    WHERE is_installed AND is_renting AND NOT isnan(availability_pct)
)
SELECT ingested_at_utc, side,
    row_number() OVER (
        PARTITION BY ingested_at_utc, side
        ORDER BY if(side = 'emptiest', availability_pct, -availability_pct), station_id,
            num_bikes_available NULLS FIRST, total_operational_capacity NULLS FIRST,
            short_name NULLS FIRST, name NULLS FIRST
    ) AS place,
    * EXCLUDE (ingested_at_utc, side)
FROM (SELECT *, unnest(['emptiest', 'fullest']) AS side FROM listed)
QUALIFY place <= 5
