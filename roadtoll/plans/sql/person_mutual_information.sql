-- Exact mutual information of person traits against death and injury level, known flags only.
WITH v AS (
    SELECT accident_no, vehicle_id,
           min(CASE WHEN vehicle_type = 18 THEN coalesce(CASE
               CASE WHEN vehicle_type_desc = 'Not Applicable' THEN coalesce(CASE
                   CASE vehicle_body_style WHEN 'OF SHD' THEN 'OF/SHD' WHEN 'SEDAN' THEN 'SED' ELSE vehicle_body_style END
                   WHEN 'P MVR' THEN 'Prime Mover (No of Trailers Unknown)'
                   WHEN 'CONVRT' THEN 'Prime Mover (No of Trailers Unknown)'
                   WHEN 'WAGON' THEN 'Station Wagon'
                   WHEN 'S WAG' THEN 'Station Wagon'
                   WHEN 'TRAY' THEN 'Utility'
                   WHEN 'TIPPER' THEN 'Heavy Vehicle'
                   WHEN 'SKIP C' THEN 'Heavy Vehicle'
                   WHEN 'SED' THEN 'Car' END, vehicle_type_desc) ELSE vehicle_type_desc END
               WHEN 'Prime Mover (No of Trailers Unknown)' THEN 6
               WHEN 'Station Wagon' THEN 2
               WHEN 'Utility' THEN 4
               WHEN 'Heavy Vehicle' THEN 72
               WHEN 'Car' THEN 1 END, vehicle_type) ELSE vehicle_type END) AS vehicle_type
    FROM vehicle GROUP BY accident_no, vehicle_id
), p AS (
    SELECT accident_no,
           CASE WHEN vehicle_id IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE vehicle_id END AS vehicle_id,
           CASE WHEN sex IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE sex END AS sex,
           CASE WHEN age_group IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE age_group END AS age_group,
           CASE WHEN road_user_type_desc IN ('Unknown', 'Not Known', 'N/A', 'NK') THEN NULL ELSE road_user_type_desc END
               AS road_user_type_desc,
           road_user_type, inj_level,
           CASE WHEN regexp_full_match(helmet_belt_worn, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(helmet_belt_worn) AS INTEGER) END
               AS belt
    FROM person
), k AS (
    SELECT p.sex, p.age_group, p.road_user_type, p.inj_level,
           CASE WHEN v.vehicle_type IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 15, 16, 19, 27, 60, 61, 62, 63, 71, 72) THEN 1
                WHEN v.vehicle_type IN (10, 11, 12, 13, 14, 20) THEN 0
                WHEN p.road_user_type_desc = 'Passengers' THEN 1
                WHEN p.road_user_type_desc IN ('Bicyclists', 'E-scooter Rider', 'Pedestrians', 'Motorcyclists',
                                               'Pillion Passengers') THEN 0 END AS in_metal_box,
           CASE WHEN p.belt IN (1, 3, 6) THEN 0 WHEN p.belt IN (2, 4, 5, 7, 8) THEN 1 END AS unprotected
    FROM p LEFT JOIN v ON p.accident_no = v.accident_no AND p.vehicle_id = v.vehicle_id
), d AS (
    SELECT sex, age_group, CAST(in_metal_box AS VARCHAR) AS in_metal_box, CAST(road_user_type AS VARCHAR) AS road_user_type,
           CAST(unprotected AS VARCHAR) AS unprotected,
           CAST(CASE WHEN inj_level = 1 THEN 1 ELSE 0 END AS VARCHAR) AS t_dead, CAST(inj_level AS VARCHAR) AS t_inj_level
    FROM k
    WHERE sex IS NOT NULL AND age_group IS NOT NULL AND in_metal_box IS NOT NULL AND road_user_type IS NOT NULL
      AND unprotected IS NOT NULL AND inj_level IS NOT NULL
), f AS (
    UNPIVOT d ON sex, age_group, in_metal_box, road_user_type, unprotected INTO NAME feature VALUE x
), ft AS (
    UNPIVOT f ON t_dead, t_inj_level INTO NAME target VALUE y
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
