SELECT station_id, lat, lon, snapshot_rows, count(area_id) AS matching_areas,
    first(area_id ORDER BY priority, area_id) AS area_id,
    first(area_name ORDER BY priority, area_id) AS area_name
FROM (
    SELECT station_id, lat, lon, count(*) AS snapshot_rows FROM {snapshots_without_nan} GROUP BY ALL
)
LEFT JOIN (SELECT * FROM service_areas WHERE NOT isnan(lat_max) AND NOT isnan(lon_max))
    ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
GROUP BY station_id, lat, lon, snapshot_rows
