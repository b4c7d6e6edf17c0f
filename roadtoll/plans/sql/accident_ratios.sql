-- Accidents with persons: vehicles, mean known protection flag, fatal ratio and lethal flag.
WITH p AS (
    SELECT accident_no,
           avg(CASE WHEN b IN (1, 3, 6) THEN 0.0 WHEN b IN (2, 4, 5, 7, 8) THEN 1.0 END) AS unprotected_ratio
    FROM (SELECT accident_no,
                 CASE WHEN regexp_full_match(helmet_belt_worn, '\s*[+-]?[0-9]+\s*')
                      THEN TRY_CAST(trim(helmet_belt_worn) AS INTEGER) END AS b
          FROM person)
    GROUP BY accident_no
)
SELECT a.accident_no, a.no_of_vehicles, a.severity, a.road_geometry, a.accident_type,
       CASE WHEN a.road_geometry IN (1, 2, 3, 4) THEN 1 ELSE 0 END AS at_intersection,
       p.unprotected_ratio,
       CASE WHEN a.no_persons <> 0 THEN a.no_persons_killed::DOUBLE / a.no_persons END AS fatal_ratio,
       CASE WHEN a.no_persons_killed > 0 THEN 1 ELSE 0 END AS is_lethal
FROM accident a JOIN p ON a.accident_no = p.accident_no
