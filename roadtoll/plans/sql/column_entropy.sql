-- Shannon entropy in bits of each main accident code over its non-null values.
WITH v AS (
    UNPIVOT (SELECT severity, speed_zone, light_condition, road_geometry, accident_type, no_of_vehicles FROM accident)
    ON severity, speed_zone, light_condition, road_geometry, accident_type, no_of_vehicles
    INTO NAME column_name VALUE value
), c AS (SELECT column_name, value, count(*) AS c FROM v WHERE value IS NOT NULL GROUP BY ALL),
n AS (SELECT column_name, sum(c) AS n, count(*) AS values FROM c GROUP BY column_name)
SELECT c.column_name, -sum(c.c / n.n * log2(c.c / n.n)) AS entropy_bits, any_value(n.values) AS values,
       CAST(any_value(n.n) AS BIGINT) AS rows
FROM c JOIN n USING (column_name)
GROUP BY c.column_name
