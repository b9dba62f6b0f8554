-- The landing table with NaN read as null.
SELECT * REPLACE (
    CASE WHEN NOT isnan(lat) THEN lat END AS lat,
    CASE WHEN NOT isnan(lon) THEN lon END AS lon,
    CASE WHEN NOT isnan(availability_pct) THEN availability_pct END AS availability_pct,
    CASE WHEN NOT isnan(dock_pct) THEN dock_pct END AS dock_pct
)
FROM station_snapshots
