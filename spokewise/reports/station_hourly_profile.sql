SELECT station_id, isodow(local) > 5 AS is_weekend, hour(local) AS hour_of_day,
    count(*) AS readings, avg(bikes) AS avg_bikes, median(bikes)::DOUBLE AS median_bikes,
    avg((bikes = 0)::INT) AS empty_share, avg((docks = 0)::INT) AS full_share
FROM {readings}
GROUP BY ALL
