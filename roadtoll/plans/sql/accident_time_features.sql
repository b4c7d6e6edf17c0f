-- Month, hour, weekday from its name, and cyclic encodings per accident.
WITH t AS (
    SELECT accident_no,
           month(try_strptime(accident_date, '%Y-%m-%d')) AS month,
           hour(try_strptime(accident_time, '%H:%M:%S')) AS hour,
           CASE day_week_desc WHEN 'Sunday' THEN 1 WHEN 'Monday' THEN 2 WHEN 'Tuesday' THEN 3
               WHEN 'Wednesday' THEN 4 WHEN 'Thursday' THEN 5 WHEN 'Friday' THEN 6 WHEN 'Saturday' THEN 7 END
               AS day_of_week
    FROM accident
)
SELECT accident_no, month, hour, day_of_week,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos
FROM t
