-- Deaths x weekday weight x hour weight, summed per hour x weekday over fatal accidents.
WITH t AS (
    SELECT hour(try_strptime(accident_time, '%H:%M:%S')) AS hour,
           CASE day_week_desc WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
               WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END
               AS day_of_week,
           severity, no_persons_killed
    FROM accident
), wd AS (
    SELECT day_of_week, 10000.0 / count(*) AS w FROM t WHERE day_of_week IS NOT NULL GROUP BY day_of_week
), wh AS (
    SELECT hour, 10000.0 / count(*) AS w FROM t WHERE hour IS NOT NULL GROUP BY hour
)
SELECT t.hour, t.day_of_week, coalesce(sum(t.no_persons_killed * wd.w * wh.w), 0.0) AS weighted_ppl_killed
FROM t JOIN wd ON t.day_of_week = wd.day_of_week JOIN wh ON t.hour = wh.hour
WHERE t.severity = 1
GROUP BY t.hour, t.day_of_week
