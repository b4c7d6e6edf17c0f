-- Rows and share of each non-null value of the main accident codes.
WITH v AS (
    UNPIVOT (SELECT CAST(severity AS VARCHAR) AS severity, CAST(speed_zone AS VARCHAR) AS speed_zone,
                    CAST(light_condition AS VARCHAR) AS light_condition, CAST(road_geometry AS VARCHAR) AS road_geometry,
                    CAST(accident_type AS VARCHAR) AS accident_type, CAST(day_of_week AS VARCHAR) AS day_of_week
             FROM accident)
    ON severity, speed_zone, light_condition, road_geometry, accident_type, day_of_week
    INTO NAME column_name VALUE value
), c AS (SELECT column_name, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows, rows / sum(rows) OVER (PARTITION BY column_name) AS share FROM c
