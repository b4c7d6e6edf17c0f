-- Accidents, fatal accidents and deaths per readable accident date.
WITH d AS (
    SELECT CAST(try_strptime(accident_date, '%Y-%m-%d') AS DATE) AS accident_date, severity, no_persons_killed
    FROM accident WHERE try_strptime(accident_date, '%Y-%m-%d') IS NOT NULL
)
SELECT accident_date, count(*) AS accidents, count(*) FILTER (WHERE severity = 1) AS fatal_accidents,
       coalesce(sum(no_persons_killed), 0) AS persons_killed
FROM d GROUP BY accident_date
