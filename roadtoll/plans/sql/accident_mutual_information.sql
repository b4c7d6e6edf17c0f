-- Exact mutual information (nats) and normalised MI of accident factors against severity outcomes.
WITH p AS (
    SELECT accident_no,
           avg(CASE WHEN b IN (1, 3, 6) THEN 0.0 WHEN b IN (2, 4, 5, 7, 8) THEN 1.0 END) AS unprotected_ratio
    FROM (SELECT accident_no,
                 CASE WHEN regexp_full_match(helmet_belt_worn, '\s*[+-]?[0-9]+\s*')
                      THEN TRY_CAST(trim(helmet_belt_worn) AS INTEGER) END AS b
          FROM person)
    GROUP BY accident_no
), r AS (
    SELECT CAST(CASE WHEN a.road_geometry IN (1, 2, 3, 4) THEN 1 ELSE 0 END AS VARCHAR) AS at_intersection,
           CAST(a.no_of_vehicles AS VARCHAR) AS no_of_vehicles, CAST(a.accident_type AS VARCHAR) AS accident_type,
           CAST(p.unprotected_ratio AS VARCHAR) AS unprotected_ratio, CAST(a.road_geometry AS VARCHAR) AS road_geometry,
           CAST(a.severity AS VARCHAR) AS t_severity,
           CAST(CASE WHEN a.no_persons_killed > 0 THEN 1 ELSE 0 END AS VARCHAR) AS t_is_lethal,
           CAST(CASE WHEN a.no_persons <> 0 THEN a.no_persons_killed::DOUBLE / a.no_persons END AS VARCHAR) AS t_fatal_ratio
    FROM accident a JOIN p ON a.accident_no = p.accident_no
), d AS (
    SELECT * FROM r
    WHERE no_of_vehicles IS NOT NULL AND accident_type IS NOT NULL AND unprotected_ratio IS NOT NULL
      AND road_geometry IS NOT NULL AND t_severity IS NOT NULL AND t_fatal_ratio IS NOT NULL
), f AS (
    UNPIVOT d ON at_intersection, no_of_vehicles, accident_type, unprotected_ratio, road_geometry
    INTO NAME feature VALUE x
), ft AS (
    UNPIVOT f ON t_severity, t_is_lethal, t_fatal_ratio INTO NAME target VALUE y
), c AS (SELECT feature, replace(target, 't_', '') AS target, x, y, count(*) AS c FROM ft GROUP BY ALL),
n AS (SELECT feature, target, sum(c) AS n FROM c GROUP BY ALL),
px AS (SELECT feature, target, x, sum(c) AS cx FROM c GROUP BY ALL),
py AS (SELECT feature, target, y, sum(c) AS cy FROM c GROUP BY ALL),
mi AS (
    SELECT c.feature, c.target, sum(c.c / n.n * ln(c.c * n.n / (px.cx * py.cy))) AS mi, any_value(n.n) AS n
    FROM c JOIN n USING (feature, target) JOIN px USING (feature, target, x) JOIN py USING (feature, target, y)
    GROUP BY ALL
), hx AS (
    SELECT feature, target, -sum(cx / n * ln(cx / n)) AS h FROM px JOIN n USING (feature, target) GROUP BY ALL
), hy AS (
    SELECT feature, target, -sum(cy / n * ln(cy / n)) AS h FROM py JOIN n USING (feature, target) GROUP BY ALL
)
SELECT mi.feature, mi.target, mi.mi,
       CASE WHEN (hx.h + hy.h) / 2 > 0 THEN mi.mi / ((hx.h + hy.h) / 2) END AS nmi, CAST(mi.n AS BIGINT) AS rows
FROM mi JOIN hx USING (feature, target) JOIN hy USING (feature, target)
