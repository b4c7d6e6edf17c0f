-- Count and percent of each factor value among all accidents and among fatal accidents.
WITH v AS (
    UNPIVOT (SELECT severity = 1 AS fatal, CAST(speed_zone AS VARCHAR) AS speed_zone,
                    CAST(light_condition AS VARCHAR) AS light_condition, road_geometry_desc, accident_type_desc,
                    day_week_desc FROM accident)
    ON speed_zone, light_condition, road_geometry_desc, accident_type_desc, day_week_desc
    INTO NAME column_name VALUE value
), c AS (
    SELECT column_name, value, count(*) AS all_rows, count(*) FILTER (WHERE fatal) AS fatal_rows
    FROM v WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, value, all_rows, 100.0 * all_rows / sum(all_rows) OVER (PARTITION BY column_name) AS all_pct,
       fatal_rows,
       coalesce(100.0 * fatal_rows / nullif(sum(fatal_rows) OVER (PARTITION BY column_name), 0), 0.0) AS fatal_pct
FROM c
