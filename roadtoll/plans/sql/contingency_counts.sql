-- Observed (factor value, severity) counts for the main accident factors.
WITH v AS (
    UNPIVOT (SELECT severity, accident_type, road_geometry, light_condition, speed_zone, no_of_vehicles FROM accident)
    ON accident_type, road_geometry, light_condition, speed_zone, no_of_vehicles
    INTO NAME feature VALUE x
)
SELECT feature, CAST(x AS INTEGER) AS x, severity AS y, count(*) AS rows
FROM v WHERE x IS NOT NULL AND severity IS NOT NULL
GROUP BY ALL
