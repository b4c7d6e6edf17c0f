-- Accidents, fatal accidents, deaths and fatal share per calendar month.
WITH d AS (
    SELECT CAST(date_trunc('month', try_strptime(accident_date, '%Y-%m-%d')) AS DATE) AS month, severity, no_persons_killed
    FROM accident WHERE try_strptime(accident_date, '%Y-%m-%d') IS NOT NULL
)
SELECT month, count(*) AS accidents, count(*) FILTER (WHERE severity = 1) AS fatal_accidents,
       coalesce(sum(no_persons_killed), 0) AS persons_killed,
       count(*) FILTER (WHERE severity = 1) / count(*) AS fatal_share
FROM d GROUP BY month
