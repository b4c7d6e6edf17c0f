-- 10000 / accidents per weekday (from its name) and per hour, over all accidents.
WITH t AS (
    SELECT CASE day_week_desc WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
               WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END AS dow,
           hour(try_strptime(accident_time, '%H:%M:%S')) AS hr
    FROM accident
)
SELECT 'weekday' AS kind, dow AS value, count(*) AS accidents, 10000.0 / count(*) AS weight
FROM t WHERE dow IS NOT NULL GROUP BY dow
UNION ALL
SELECT 'hour', hr, count(*), 10000.0 / count(*) FROM t WHERE hr IS NOT NULL GROUP BY hr
