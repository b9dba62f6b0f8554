-- The alerts of every row of a relation named `zoned`.
SELECT * EXCLUDE (b, p, v, e, alert),
    alert[1] AS alert_type,
    if(alert[3], 'critical', if(alert[4], 'high', 'medium')) AS alert_severity,
    round(alert[5]::DECIMAL(18, 11), 4)::DOUBLE AS dispatch_priority_score
FROM (
    -- Type, whether it holds, whether it is critical, whether it is high, and the score.
    SELECT *, unnest([
        ('BIKE_SHORTAGE', is_critically_low_bikes, p = 0, p < 0.05,
            if(b = 0, 1, (1 - coalesce(p, 0)) * least(1, 0.5 + greatest(0, -v)))),
        ('DOCK_OVERFLOW', is_critically_low_docks, dock_pct = 0, dock_pct < 0.05,
            if(num_docks_available = 0, 1, (1 - coalesce(dock_pct, 0))
                * least(1, 0.5 + greatest(0, -dock_fill_velocity_per_min)))),
        ('CRITICAL_DRAIN', v <= -0.5 AND b > 0, v <= -1, v <= -0.7,
            least(1, -v) * (1 - coalesce(p, 0.5))),
        ('IMMINENT_EMPTY', e <= 15 AND b > 0, e <= 5, e <= 10, 1 - e / 15)
    ]) AS alert
    FROM (
        SELECT *, num_bikes_available AS b, availability_pct AS p,
            depletion_velocity_per_min AS v, est_minutes_to_empty AS e
        FROM zoned
    )
)
WHERE alert[2]
