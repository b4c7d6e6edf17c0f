-- Chi-square of each factor against the lethal flag over the full r x k table, Yates for one degree of freedom.
WITH v AS (
    UNPIVOT (SELECT CASE WHEN no_persons_killed > 0 THEN 1 ELSE 0 END AS y,
                    accident_type, road_geometry, light_condition, speed_zone, no_of_vehicles FROM accident)
    ON accident_type, road_geometry, light_condition, speed_zone, no_of_vehicles
    INTO NAME feature VALUE x
), o AS (SELECT feature, x, y, count(*) AS o FROM v WHERE x IS NOT NULL GROUP BY ALL),
rx AS (SELECT feature, x, sum(o) AS rx FROM o GROUP BY ALL),
cy AS (SELECT feature, y, sum(o) AS cy FROM o GROUP BY ALL),
s AS (SELECT feature, sum(o) AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS k FROM o GROUP BY feature),
cells AS (
    SELECT rx.feature, rx.rx * cy.cy / s.n AS e, coalesce(o.o, 0) AS o, (s.r - 1) * (s.k - 1) AS dof, s.n
    FROM rx JOIN cy ON rx.feature = cy.feature JOIN s ON rx.feature = s.feature
    LEFT JOIN o ON o.feature = rx.feature AND o.x = rx.x AND o.y = cy.y
)
SELECT feature,
       sum(power(abs(o - e) - CASE WHEN dof = 1 THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) AS chi2,
       CAST(any_value(dof) AS INTEGER) AS dof, CAST(any_value(n) AS BIGINT) AS n
FROM cells GROUP BY feature
