SELECT coalesce(z.neighborhood_cluster, 'all') AS neighborhood_cluster,
    coalesce(z.snapshot_date, 'all') AS snapshot_date, count(*) AS snapshot_rows,
    sum(num_bikes_available) / nullif(sum(total_operational_capacity), 0) AS weighted_availability,
    avg(availability_pct) AS plain_availability
FROM {zoned_history} AS z
WHERE num_bikes_available + total_operational_capacity + availability_pct IS NOT NULL
GROUP BY CUBE (z.neighborhood_cluster, z.snapshot_date)
HAVING count(*) > 0
