-- Lethal share of accidents per known speed zone, with a 95% Wilson score interval.
WITH c AS (
    SELECT speed_zone, count(*) AS accidents, count(*) FILTER (WHERE no_persons_killed > 0) AS lethal_accidents
    FROM accident WHERE speed_zone IS NOT NULL AND speed_zone NOT IN (777, 999)
    GROUP BY speed_zone
), w AS (
    SELECT *, lethal_accidents::DOUBLE / accidents AS p, 1.959963984540054 AS z FROM c
)
SELECT speed_zone, accidents, lethal_accidents, p AS lethal_share,
       greatest(0.0, (p + z * z / (2 * accidents)) / (1 + z * z / accidents)
           - z * sqrt(p * (1 - p) / accidents + z * z / (4 * accidents * accidents)) / (1 + z * z / accidents))
           AS share_lower,
       least(1.0, (p + z * z / (2 * accidents)) / (1 + z * z / accidents)
           + z * sqrt(p * (1 - p) / accidents + z * z / (4 * accidents * accidents)) / (1 + z * z / accidents))
           AS share_upper
FROM w
