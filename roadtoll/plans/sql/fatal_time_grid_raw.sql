-- Deaths per hour x weekday over fatal accidents.
WITH t AS (
    SELECT hour(try_strptime(accident_time, '%H:%M:%S')) AS hour,
           CASE day_week_desc WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
               WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END
               AS day_of_week,
           no_persons_killed
    FROM accident WHERE severity = 1
)
SELECT hour, day_of_week, coalesce(sum(no_persons_killed), 0) AS killed
FROM t WHERE hour IS NOT NULL AND day_of_week IS NOT NULL
GROUP BY hour, day_of_week
